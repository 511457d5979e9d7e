"""Structured Streaming jobs over kiosk record streams."""
