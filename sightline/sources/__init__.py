"""Readers and writers: stored tables, CSV, JSON lines, zip archives, KML and HTML."""
