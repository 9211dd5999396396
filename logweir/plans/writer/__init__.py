"""Topic consumption queries."""
