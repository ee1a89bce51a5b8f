"""Batch and streaming analytics over polled video counters, built on PySpark."""

__version__ = "0.1.0"
