"""Multiclass classification of large tables on Apache Spark."""

__version__ = "0.1.0"
