"""Keyed, format-preserving pseudonymization of PII and credentials."""
