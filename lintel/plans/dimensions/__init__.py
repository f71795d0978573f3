"""Dimension tables for reporting, including code lists and the calendar."""
