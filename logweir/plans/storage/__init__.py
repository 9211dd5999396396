"""Loading, maintenance and export of the log table."""
