"""Audit reports on input data quality and on the records the migration drops, duplicates or changes."""
