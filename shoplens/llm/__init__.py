"""Operators for preparing text and web pages as language-model training data."""
