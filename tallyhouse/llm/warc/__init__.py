"""Zstandard-compressed web archives (WARC, ISO 28500), stored as a dictionary followed by one frame per record."""
