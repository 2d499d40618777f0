"""Jobs that read or write version histories."""
