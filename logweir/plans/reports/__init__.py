"""Operational reports."""
