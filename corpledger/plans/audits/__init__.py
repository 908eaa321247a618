"""Audits of the fetcher."""
