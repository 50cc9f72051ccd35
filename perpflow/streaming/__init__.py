"""Structured Streaming loads: landed files to the stored tables, restart-safe."""
