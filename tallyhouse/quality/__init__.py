"""Data quality: silver layer tests, audits of data dropped while building silver, and reconciliations.

Tests only report failures; they never modify data or block a load.
"""
