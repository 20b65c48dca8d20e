"""Preparing training data for language models: filters, deduplication, mixing, tokens, chats."""
