"""Structured Streaming jobs over arriving report submissions, charge files
and unit rows."""
