"""Readers and writers: typed tables, delivered text lines, generators."""
