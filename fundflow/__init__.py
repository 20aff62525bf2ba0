"""Spark jobs that load, validate and analyse the daily reports of investment funds."""

__version__ = "0.1.0"
