"""Operators for preparing text, page and vector tables as training data."""
