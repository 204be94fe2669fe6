"""Table sinks and the file utilities that make their writes safe to interrupt and retry."""
