"""Open-data jobs, grouped by layer. Each reads the raw tables in `source_dir` and the lake in `lake_dir`."""
