"""Sampling, pre-aggregation and size diagnostics for the skewed hit-to-visit join."""
