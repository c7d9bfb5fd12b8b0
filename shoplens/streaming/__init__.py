"""Structured Streaming jobs over the app tracker feed and landing session files."""
