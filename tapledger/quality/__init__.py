"""Data quality checks that explain which rows the daily job kept, dropped or double-counted."""
