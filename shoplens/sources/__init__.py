"""Readers and writers for the shop's tables and result files."""
