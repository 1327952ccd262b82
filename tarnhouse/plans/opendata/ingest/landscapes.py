"""Bronze ingestion of protected sites: a curated list enriched with official designations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    max_by,
    replace,
    struct,
    translate,
    upper,
    when,
)

from tarnhouse.functions.parsing import is_non_empty, trimmed
from tarnhouse.operators.ranking import latest
from tarnhouse.plans.opendata.bronze import json_bronze
from tarnhouse.plans.opendata.region import LANDSCAPE_BOX
from tarnhouse.sources.feeds import ARRIVAL_ORDER, LANDING_FIELDS, Feeds

_SITE_FIELDS = """name string, designation string, biome string, landscape_type string, habitat_category string,
    area_hectares double, lat double, lon double, managing_org string, public_access boolean, key_species string"""
_DESIGNATION_FIELDS = (
    "attributes struct<SSSI_NAME string, STATUS string, HECTARES double>"
)

# Default values for sites that appear only in the official list.
OFFICIAL_DEFAULTS = {
    "designation": "SSSI",
    "landscape_type": "SSSI",
    "biome": "Temperate",
    "habitat_category": "Mixed",
    "public_access": True,
}


def _latest_non_null(column_name: str) -> Column:
    return max_by(
        column_name, when(col(column_name).isNotNull(), struct(*ARRIVAL_ORDER))
    )


def _match_sites_by_name(records: DataFrame) -> DataFrame:
    """Return the latest `site` and `official` record per ingest date and case-insensitive name; either may be null.

    A single aggregation replaces two deduplications and a full outer join.
    """
    name_key = lower(
        coalesce("sites.name", trimmed("designations.attributes.SSSI_NAME"))
    )
    keyed_df = records.withColumn("name_key", name_key).filter(is_non_empty("name_key"))
    return keyed_df.groupBy("ingest_date", "name_key").agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("arrival"),
        _latest_non_null("sites").alias("site"),
        _latest_non_null("designations.attributes").alias("official"),
    )


def _deduplicate_sites(rows: DataFrame) -> DataFrame:
    """Keep the latest row per ingest date and case-insensitive site name.

    A late-arriving record for a date that was already ingested appends a newer row, which supersedes the earlier one.
    """
    return latest(rows, ["ingest_date", lower("name")], ARRIVAL_ORDER)


@json_bronze(
    Feeds(
        sites=f"struct<{_SITE_FIELDS}>", designations=f"struct<{_DESIGNATION_FIELDS}>"
    ),
    combines_records=True,
    counts={"enriched_sites": "count_if(is_enriched)"},
    breakdown={"total_sites": "count(*)", "api_enrichments": "count_if(is_enriched)"},
    unpack=_deduplicate_sites,
    fields=f"""{LANDING_FIELDS}, {_SITE_FIELDS}, origin string, is_enriched boolean, ne_status string, ne_hectares double,
        habitat_id string, landscape_code string, habitat_cat_code string, in_nw_bbox boolean""",
)
def landscapes(records: DataFrame) -> DataFrame:
    """Return each ingest date's curated sites enriched with their official status, plus any unmatched designations."""
    official = col("official")
    is_curated = col("site").isNotNull()
    sites_df = _match_sites_by_name(records).select(
        "ingest_date", "arrival.*", "site.*", "site", "official"
    )
    defaults = OFFICIAL_DEFAULTS | {
        "name": trimmed(official["SSSI_NAME"]),
        "area_hectares": official["HECTARES"],
    }
    filled_df = sites_df.withColumns(
        {
            name: when(is_curated, col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )
    return filled_df.withColumns(
        {
            "origin": when(is_curated, "curated").otherwise("official"),
            "is_enriched": is_curated & official.isNotNull(),
            "ne_status": official["STATUS"],
            "ne_hectares": when(is_curated, official["HECTARES"]),
            "habitat_id": replace(
                translate(lower("name"), " ", "_"), lit("&"), lit("and")
            ),
            "landscape_code": translate(upper("designation"), " ", "_"),
            "habitat_cat_code": translate(upper("habitat_category"), " /", "__"),
            "in_nw_bbox": LANDSCAPE_BOX.contains("lat", "lon"),
        }
    ).drop("site", "official")
