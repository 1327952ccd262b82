"""A retail and marketing warehouse and an open-data lake, built as PySpark jobs."""

__version__ = "0.2.0"
