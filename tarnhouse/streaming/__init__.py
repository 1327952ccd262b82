"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job reads only new files, stops once all available data is processed, and checkpoints its progress in the lake, so
it can be scheduled at any frequency. `files_per_batch` splits a backlog into smaller micro-batches.
"""
