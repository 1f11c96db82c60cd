"""Raincheck: a Spark warehouse that relates restaurant ratings to the weather."""

__version__ = "0.1.0"
