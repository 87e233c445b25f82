"""Spark jobs for a service that collects, loads and summarises product reviews."""

__version__ = "0.1.0"
