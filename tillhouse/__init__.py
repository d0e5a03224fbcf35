"""Tillhouse: load daily retail CSV files into bronze, silver and gold tables on vanilla Spark."""

__version__ = "0.2.0"
