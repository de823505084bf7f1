"""Structured Streaming loaders and refreshes over landed export files."""
