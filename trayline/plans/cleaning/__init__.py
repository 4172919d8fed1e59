"""Deduplicate and parse raw sales lines, and report on data quality."""
