"""Postcode and airport ingestion. Each source combines several feeds, distinguished by `record_type`.

A bronze record holds the typed fields that the lake uses, plus the full raw record in `payload`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, when

from tarnhouse.functions.parsing import null_to_empty, parse_number
from tarnhouse.functions.rules import translate_code
from tarnhouse.plans.opendata import region
from tarnhouse.plans.opendata.bronze import json_bronze
from tarnhouse.sources.feeds import (
    LANDING_COLUMNS,
    LANDING_FIELDS,
    Feeds,
    build_string_struct,
)
from tarnhouse.sources.raw import to_ddl

_POSTCODE_FIELDS = """postcode string, outcode string, incode string, quality int, latitude double, longitude double,
    eastings int, northings int, country string, region string, admin_county string, admin_district string,
    admin_ward string, parish string, parliamentary_constituency string, lsoa string, msoa string"""
_DISTRICT_FIELDS = """outcode string, latitude double, longitude double, admin_district array<string>,
    admin_ward array<string>, country array<string>"""


@json_bronze(
    Feeds(
        postcodes=f"struct<{_POSTCODE_FIELDS}>", outcodes=f"struct<{_DISTRICT_FIELDS}>"
    ),
    breakdown={
        "outcodes": "count_if(record_type = 'outcode')",
        "postcodes": "count_if(record_type = 'postcode')",
    },
    fields=f"""{LANDING_FIELDS}, record_type string, {_POSTCODE_FIELDS}, prefix string, reported_outcode string,
        admin_districts array<string>, admin_wards array<string>, countries array<string>, payload string""",
)
def postcodes(lookups: DataFrame) -> DataFrame:
    """Return all postcode lookups, plus the district lookups that belong to the region."""
    district = col("outcodes")
    is_district = col("feed") == "outcodes"
    tagged_df = lookups.withColumns(
        {
            "record_type": when(is_district, "outcode").otherwise("postcode"),
            "prefix": when(is_district, region.extract_postcode_area("subject")),
        }
    )
    filtered_df = tagged_df.filter(~is_district | col("prefix").isNotNull()).select(
        "*", "postcodes.*"
    )
    return filtered_df.withColumns(
        {
            "outcode": when(is_district, col("subject")).otherwise(col("outcode")),
            "latitude": coalesce("latitude", district["latitude"]),
            "longitude": coalesce("longitude", district["longitude"]),
            "reported_outcode": district["outcode"],
            "admin_districts": when(
                is_district, coalesce(district["admin_district"], array())
            ),
            "admin_wards": district["admin_ward"],
            "countries": district["country"],
        }
    ).drop("feed", "subject", "postcodes", "outcodes")


# Columns of the three CSV feeds. Those in `SHARED_COLUMNS` are read from whichever feed provides them.
SHARED_COLUMNS = ["id", "name", "length_ft", "surface", "frequency_mhz"]
_AIRPORT_FEED_COLUMNS = {
    "airports": [
        "ident",
        "type",
        "latitude_deg",
        "longitude_deg",
        "elevation_ft",
        "iso_country",
        "iso_region",
        "municipality",
        "scheduled_service",
        "iata_code",
        *SHARED_COLUMNS,
    ],
    "runways": [
        "airport_ident",
        "width_ft",
        "lighted",
        "closed",
        "le_ident",
        *SHARED_COLUMNS,
    ],
    "frequencies": ["airport_ident", "type", "description", *SHARED_COLUMNS],
}
_RECORD_TYPES = {"airports": "airport", "runways": "runway", "frequencies": "frequency"}
_AIRPORT_FIELDS = {
    name: "string" for columns in _AIRPORT_FEED_COLUMNS.values() for name in columns
} | {
    "latitude_deg": "double",
    "longitude_deg": "double",
}


@json_bronze(
    Feeds(
        **{
            feed: build_string_struct(columns)
            for feed, columns in _AIRPORT_FEED_COLUMNS.items()
        }
    ),
    breakdown={
        feed: f"count_if(record_type = '{record_type}')"
        for feed, record_type in _RECORD_TYPES.items()
    },
    fields=f"""{LANDING_FIELDS}, record_type string, {to_ddl(_AIRPORT_FIELDS)}, in_nw_england boolean,
        is_key_nw boolean, payload string""",
)
def airports(lists: DataFrame) -> DataFrame:
    """Return GB airports with regional flags, plus all runways and radio frequencies."""
    merged_cols = [
        coalesce(
            *[
                col(feed)[name]
                for feed, columns in _AIRPORT_FEED_COLUMNS.items()
                if name in columns
            ]
        ).alias(name)
        for name in _AIRPORT_FIELDS
    ]
    records_df = lists.select(
        *LANDING_COLUMNS,
        translate_code("feed", _RECORD_TYPES).alias("record_type"),
        *merged_cols,
        "payload",
    )

    is_airport = col("record_type") == "airport"
    latitude = parse_number("latitude_deg")
    longitude = parse_number("longitude_deg")
    return records_df.filter(~is_airport | (col("iso_country") == "GB")).withColumns(
        {
            "airport_ident": null_to_empty(coalesce("ident", "airport_ident")),
            "latitude_deg": when(longitude.isNotNull(), latitude),
            "longitude_deg": when(latitude.isNotNull(), longitude),
            "in_nw_england": when(
                is_airport, region.AIRPORT_BOX.contains(latitude, longitude)
            ),
            "is_key_nw": when(
                is_airport, null_to_empty("ident").isin(*region.KEY_AIRPORTS)
            ),
        }
    )
