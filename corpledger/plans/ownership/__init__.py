"""Ownership chains."""
