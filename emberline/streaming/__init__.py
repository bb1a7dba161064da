"""Structured Streaming word counts and archives over a line feed."""
