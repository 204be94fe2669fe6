"""Climate products: summaries, extremes, indices, trends and maps."""
