"""Approximate aggregations."""
