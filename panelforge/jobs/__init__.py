"""Runnable jobs of the form job(spark, source_folder) -> DataFrame."""
