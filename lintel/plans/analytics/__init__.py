"""Metrics derived from the published series."""
