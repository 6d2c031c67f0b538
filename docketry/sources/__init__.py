"""Readers and writers for input tables, export files and stored results."""
