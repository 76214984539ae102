"""Preparing text and vectors for training language models: one module per operation."""
