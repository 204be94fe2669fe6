"""Station network analysis: reporting activity and spatial proximity."""
