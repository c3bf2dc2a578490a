"""Readers and writers: delivered edge files, consolidated tables, metric store."""
