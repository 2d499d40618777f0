"""Data sources: bronze tables, the landing folder and its CSV files."""
