"""Live dashboard tables."""
