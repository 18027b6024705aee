"""Readers and parsers for the raw rating feed, the movie catalogue and zip archives."""
