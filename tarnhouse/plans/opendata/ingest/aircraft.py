"""Bronze ingestion of the aircraft register and regional air traffic snapshots."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullifzero,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    try_subtract,
    xxhash64,
)

from tarnhouse.functions.dates import date_literal
from tarnhouse.functions.parsing import (
    null_to_empty,
    null_to_false,
    or_zero,
    parse_whole_number,
    trimmed,
)
from tarnhouse.functions.rules import contains_any
from tarnhouse.operators.combining import union_all
from tarnhouse.operators.nested import array_to_columns
from tarnhouse.plans.model import Setting
from tarnhouse.plans.opendata.bronze import typed_bronze
from tarnhouse.plans.opendata.region import AIRSPACE
from tarnhouse.sources.csv_files import read_csv
from tarnhouse.sources.feeds import LANDING_COLUMNS, Feeds

# Known CSV header aliases for each field, in order of preference.
REGISTER_HEADERS = {
    "registration": ("Registration", "registration"),
    "manufacturer": ("Manufacturer", "manufacturer"),
    "aircraft_type": ("Type", "type", "Aircraft Type"),
    "year_of_manufacture": ("Year of Manufacture", "year_of_manufacture"),
    "registered_owner": ("Registered Owner", "registered_owner"),
    "status": ("Status", "status"),
    "base": ("Base", "base"),
}

# Makes and models classified as business jets.
JET_MAKES = (
    "Cessna Citation",
    "Bombardier",
    "Gulfstream",
    "Dassault Falcon",
    "Embraer",
    "Learjet",
    "Hawker",
    "Beechcraft King Air",
    "Pilatus PC-12",
    "Pilatus PC-24",
    "HondaJet",
    "Eclipse",
    "Raytheon",
)

OLD_JET_YEARS = 15

# Array index and data type of each field in an aircraft state vector.
STATE_VECTOR_FIELDS = {
    "icao24": (0, "string"),
    "callsign": (1, "string"),
    "origin_country": (2, "string"),
    "longitude": (5, "double"),
    "latitude": (6, "double"),
    "altitude_m": (7, "double"),
    "on_ground": (8, "boolean"),
    "velocity_ms": (9, "double"),
    "heading_deg": (10, "double"),
    "vertical_rate_ms": (11, "double"),
    "geo_altitude_m": (13, "double"),
}

AIR_STATE_FEEDS = Feeds(air_states="struct<`time` bigint, states array<array<string>>>")


def read_register_files(
    spark: SparkSession, paths_by_date: Mapping[date, str]
) -> DataFrame:
    """Read aircraft register CSVs as feed records, given a mapping of download date to file or directory.

    Record IDs are derived from the file and row position, so they are stable across retries. They are negative, so they
    cannot collide with the IDs of landed records.
    """
    payload = struct(
        *[col(name).alias(headers[0]) for name, headers in REGISTER_HEADERS.items()]
    )
    base_id = shiftleft(shiftrightunsigned(xxhash64("file_id"), 33) - 2**31, 32)
    return union_all(
        read_csv(spark, path, REGISTER_HEADERS).select(
            (base_id + col("position")).alias("record_id"),
            lit("aircraft_register").alias("feed"),
            col("file_id").alias("subject"),
            date_literal(download_date).cast("timestamp_ntz").alias("ingested_at"),
            to_json(payload).alias("payload"),
        )
        for download_date, path in paths_by_date.items()
    )


# Parse the payload as a map, because a struct cannot hold headers that differ only in case.
@typed_bronze(Feeds(aircraft_register="map<string, string>"), Setting.AS_OF)
def registered_jets(records: DataFrame, as_of: date) -> DataFrame:
    """Filter the register to business jets and compute their age in the year of `as_of`."""
    payload = col("aircraft_register")
    cleaned_columns = {
        name: null_to_empty(trimmed(coalesce(*[payload[header] for header in headers])))
        for name, headers in REGISTER_HEADERS.items()
    }
    aircraft_df = records.withColumns(cleaned_columns)
    year = parse_whole_number("year_of_manufacture")
    age = try_subtract(lit(as_of.year), nullifzero(year))
    return aircraft_df.filter(
        contains_any(concat_ws(" ", "manufacturer", "aircraft_type"), JET_MAKES)
    ).select(
        *LANDING_COLUMNS,
        "registration",
        "manufacturer",
        "aircraft_type",
        year.alias("year_of_manufacture"),
        age.alias("age_years"),
        null_to_false(age >= OLD_JET_YEARS).alias("is_old_jet"),
        "registered_owner",
        "status",
        "base",
    )


@typed_bronze(AIR_STATE_FEEDS)
def air_traffic(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per aircraft state vector, without deduplicating."""
    states_df = snapshots.select(
        *LANDING_COLUMNS,
        or_zero("air_states.time").alias("snapshot_time"),
        posexplode("air_states.states").alias("state_index", "state"),
    )
    positions_df = states_df.select(
        "record_id",
        "state_index",
        "ingest_date",
        "ingested_at",
        *array_to_columns("state", STATE_VECTOR_FIELDS),
        "snapshot_time",
        lit(AIRSPACE).alias("region"),
    )
    return positions_df.withColumn("callsign", null_to_empty(trimmed("callsign")))
