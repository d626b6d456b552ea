"""Preparation of training text for language models: filtering, de-duplication, counting, packing and sharding."""
