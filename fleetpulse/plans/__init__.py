"""Batch jobs over the data lake tables. Each job is safe to rerun after a failure."""
