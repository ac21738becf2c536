"""Batch jobs. Each takes DataFrames and output directories, composes operators and writes the results."""
