"""Pipeline logic expressed as DataFrame transformations.

These functions never modify tables. Intermediate results that are reused are eagerly materialized
to the shared scratch directory.
"""
