"""Data tests and monitors."""
