"""Shared test data builders, assertion helpers and pure-Python reference implementations."""
