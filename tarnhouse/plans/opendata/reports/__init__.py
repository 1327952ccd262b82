"""Rollups, rankings and published reports built on the silver tables, one module per subject area."""
