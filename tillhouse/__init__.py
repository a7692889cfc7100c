"""Tillhouse: a retail event warehouse built from Spark batch and streaming jobs."""

__version__ = "0.1.0"
