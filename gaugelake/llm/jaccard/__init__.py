"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join."""
