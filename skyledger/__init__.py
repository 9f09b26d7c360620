"""Curate sky catalogues on Spark: ingest, validate, cross-match, enrich and track changes."""

__version__ = "0.1.0"
