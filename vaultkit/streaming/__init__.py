"""Structured Streaming jobs that keep landing and vault tables current."""
