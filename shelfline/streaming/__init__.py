"""Restartable streaming jobs that keep a stored table up to date."""
