"""Encode predictors as feature vectors, using explicit encodings or declared semantic types."""
