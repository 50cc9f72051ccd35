"""Table specs, readers of landed tables, the versioned table store and report sinks."""
