"""Dashboard panels and lookups."""
