"""The jobs. Each job has a DataFrame-level function and a runner of (spark, source_dir)."""
