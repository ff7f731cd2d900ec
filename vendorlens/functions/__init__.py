"""Shared column expressions, ordered statistics and display formatting."""
