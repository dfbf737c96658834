"""Spark pipelines that ingest user feedback on model responses and link it to the corresponding traces."""
