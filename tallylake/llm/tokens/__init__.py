"""Exact token counts for texts of any length."""
