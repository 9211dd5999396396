"""Tests for the logweir library."""
