"""PII detection and redaction using regex patterns and a word-shape tagger."""
