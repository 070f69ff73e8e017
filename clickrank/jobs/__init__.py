"""Batch jobs that write tables and serving keys. Every job is safe to rerun."""
