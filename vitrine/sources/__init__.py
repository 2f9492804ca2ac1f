"""Table readers: batch and streaming scans of the stored tables."""
