"""Readers and writers for the course tables."""
