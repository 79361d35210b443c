"""Structured Streaming jobs. Each keeps a stored table up to date and can be stopped safely at any time."""
