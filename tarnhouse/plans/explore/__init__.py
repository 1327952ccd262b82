"""Data exploration: the raw table catalog, and ad-hoc SQL over the raw tables and the lake."""
