"""Structured Streaming jobs for ingestion, comparison and reconciliation.

Each job streams its input table, processes all available data and returns the stored result. Rerunning
with the same `output_dir` processes only new files. For long-running queries, the `start_*` functions
accept any streaming DataFrame and trigger. Late data is never dropped.
"""
