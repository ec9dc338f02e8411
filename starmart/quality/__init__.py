"""Data quality rules, the star schema quality gate, and diagnostics for fixing source data."""
