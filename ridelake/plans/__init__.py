"""Composed jobs: the load, merges, resumable ingestion and the named report jobs."""
