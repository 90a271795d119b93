"""Restartable Structured Streaming jobs over landing folders of delivered files."""
