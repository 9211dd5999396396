"""Ingestion of REST and OTLP requests."""
