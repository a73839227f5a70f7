"""Batch pipeline: load extracts into staging, build the star schema and serve it to consumers."""
