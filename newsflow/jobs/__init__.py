"""Batch ETL jobs, invoked by a scheduler either directly or through the CLI."""
