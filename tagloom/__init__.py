"""Audience data management for advertising request logs, on PySpark."""

__version__ = "0.1.0"
