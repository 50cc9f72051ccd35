"""Reusable DataFrame operators composed from Spark's built-in aggregates and windows."""
