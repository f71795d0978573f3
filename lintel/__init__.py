"""Spark pipelines that turn published building statistics cubes and workbooks into reports."""

__version__ = "0.1.0"
