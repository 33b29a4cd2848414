"""Structured Streaming runs of the response flattening over a landing folder."""
