"""Preparing text for training language models: filters, deduplication, tokens, mixing, shards."""
