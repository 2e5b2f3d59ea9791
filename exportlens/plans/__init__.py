"""Composed jobs: the report, its quality checks, trends and per-folder runs."""
