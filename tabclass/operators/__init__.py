"""Reusable DataFrame transformations. Column names are always passed as parameters."""
