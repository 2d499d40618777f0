"""Named Parquet tables with atomic writes."""
