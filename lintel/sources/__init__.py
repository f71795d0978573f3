"""Readers for input tables, API responses and workbooks."""
