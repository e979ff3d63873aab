"""Reusable DataFrame transformations: ranking, de-duplication, runs, sketches, metrics."""
