"""Subscriber master data and weekly usage analytics for a mobile operator, on Apache Spark."""

__version__ = "0.1.0"
