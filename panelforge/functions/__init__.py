"""Column expressions and period-label rules (parsed from column names while a plan is built)."""
