"""Batch jobs for ingestion, report publishing and table maintenance."""
