"""Dataset specs, declared schemas, models, analyses, reports and the two refresh modes."""
