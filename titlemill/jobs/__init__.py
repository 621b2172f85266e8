"""Batch jobs that write tables and datasets."""
