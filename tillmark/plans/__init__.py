"""Batch jobs that read source files or tables and publish warehouse tables."""
