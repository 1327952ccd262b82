"""Open-data lake: public sources ingested into bronze, conformed to specs in silver, and reported on in gold."""
