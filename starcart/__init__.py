"""Starcart: a PySpark star-schema warehouse and analytics for e-commerce events."""

__version__ = "0.1.0"
