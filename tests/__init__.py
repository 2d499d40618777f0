"""Tests for the shelfline library."""
