"""Trace and request analysis."""
