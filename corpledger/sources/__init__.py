"""Declared schemas and readers for the raw tables, key files and request-log files."""
