"""Forecast a film's final admissions from its first days on a daily chart, with Spark."""

__version__ = "0.1.0"
