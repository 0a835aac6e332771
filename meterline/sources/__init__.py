"""Readers: the JSON-lines feed (batch and streaming) and stored tables."""
