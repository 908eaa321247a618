"""Attempt-level queries over the request log."""
