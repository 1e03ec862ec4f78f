"""Structured Streaming jobs that update tables incrementally.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. They store it in
lake tables instead of Spark's state store, and each micro-batch rewrites only the affected data.
"""
