"""Reusable column expressions for row-level transformations."""
