"""Readers for tables, delimited files and uploads, and writers for results."""
