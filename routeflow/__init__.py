"""Validate, route and audit streams of JSON person records with Spark."""

__version__ = "0.2.0"
