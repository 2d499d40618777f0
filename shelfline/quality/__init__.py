"""Data quality audits, rule reports, quarantines and repairs for raw data."""
