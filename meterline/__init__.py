"""Ingest, clean, validate and analyse readings from a fleet of electricity meters with Spark."""

__version__ = "0.1.0"
