"""Continuous ingestion of the sales export feed."""
