"""Quotemill: a daily stock-quote warehouse and its analytics, written for Apache Spark."""

__version__ = "0.1.0"
