"""Preparing text and embedding tables as training data for language models."""
