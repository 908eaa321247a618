"""Batch jobs that maintain tables from DataFrames. Each is safe to rerun after an interruption."""
