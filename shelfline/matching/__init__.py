"""Account hierarchies, merges and duplicate detection."""
