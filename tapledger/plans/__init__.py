"""Batch jobs that transform raw taps into cleaned tables and daily reports."""
