"""Ingest landed responses, records and files into bronze tables, with one module per source family."""
