"""Whole jobs over stored tables, and the named queries that run them over a folder."""
