"""Spark runtime utilities for jobs: sessions, shared scratch storage and threads."""
