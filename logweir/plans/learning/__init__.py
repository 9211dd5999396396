"""Models trained on logs."""
