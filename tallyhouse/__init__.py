"""Tallyhouse: Spark jobs for common SQL data warehouse workloads."""

__version__ = "0.1.0"
