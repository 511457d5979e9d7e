"""Readers for landed tables and record streams."""
