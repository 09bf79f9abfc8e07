"""Readers, parsers and writers for papers, feeds, models and run records."""
