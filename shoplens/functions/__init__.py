"""Reusable column expressions and aggregate helpers."""
