"""Structured Streaming jobs over landing link lines and points."""
