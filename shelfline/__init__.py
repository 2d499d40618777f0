"""Retail data pipelines from landing folder to validated tables and reports, on open-source Apache Spark."""

__version__ = "0.1.0"
