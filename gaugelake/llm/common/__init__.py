"""Shared corpus utilities: text batching, word splitting, row keys and intermediate tables."""
