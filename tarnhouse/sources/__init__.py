"""Data sources and sinks: raw tables, feeds, files, lake tables and the catalog."""
