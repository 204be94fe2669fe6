"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file."""
