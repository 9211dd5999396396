"""Batch jobs that read input, apply operators, and write to the given locations."""
