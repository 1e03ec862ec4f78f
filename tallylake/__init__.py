"""Incremental ingestion and Bronze/Silver/Gold analytics on Spark."""
