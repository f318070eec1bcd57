"""Feeds, landing tables and publishing."""
