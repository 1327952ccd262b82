"""Warehouse-wide table storage, data quality tests, daily build, exports and diagnostics."""
