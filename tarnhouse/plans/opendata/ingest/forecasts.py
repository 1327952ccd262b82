"""Bronze ingestion of forecast API responses.

Each response holds parallel arrays covering about four days, and consecutive responses overlap.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode_outer, when

from tarnhouse.operators.nested import explode_parallel_lists
from tarnhouse.plans.opendata.bronze import json_bronze
from tarnhouse.sources.raw import HOURLY_VARIABLES, WEATHER_RESPONSES, to_ddl

AIR_DENSITY = 1.225  # kg/m^3 at sea level

POINT_COLUMNS = ["point_id", "point_label", "latitude", "longitude", "elevation"]

WEATHER_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "visibility",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "surface_pressure",
    "uv_index",
    "weather_code",
]
WIND_VARIABLES = [
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "wind_speed_80m",
    "wind_direction_80m",
    "wind_speed_120m",
    "wind_direction_120m",
    "temperature_2m",
    "surface_pressure",
]

_RESPONSE_FIELDS = """response_id bigint, hour_index int, ingested_at timestamp_ntz, point_id string, point_label string,
    latitude double, longitude double, elevation double"""
_WEATHER_FIELDS = to_ddl({name: HOURLY_VARIABLES[name] for name in WEATHER_VARIABLES})
_WIND_FIELDS = to_ddl(
    {name: HOURLY_VARIABLES[name] for name in WIND_VARIABLES}
    | {"wind_power_density_80m": "double"}
)


def power_density(speed: Column) -> Column:
    """Return the wind power density in W/m^2 for a speed in m/s, or null if the speed is not positive."""
    return when(speed > 0, 0.5 * AIR_DENSITY * speed**3)


def _explode_hourly_responses(
    responses: DataFrame, feed: str, variables: Sequence[str], *extra_columns: str
) -> DataFrame:
    feed_df = responses.filter(col("feed") == feed).withColumn(
        "ingest_date", col("ingested_at").cast("date")
    )
    hourly_df = explode_parallel_lists(
        feed_df, "hourly", "time", variables, "hour_index"
    )
    hour_text = col("time").alias("hour_text")
    return hourly_df.select(
        "response_id",
        "hour_index",
        "ingest_date",
        "ingested_at",
        *POINT_COLUMNS,
        *extra_columns,
        hour_text,
        *variables,
    )


def _build_hourly_schema(variables: str) -> str:
    return f"hour_text string, {variables}, hourly_data array<struct<`timestamp` string, `time` string, {variables}>>"


def _flatten_hourly_records(variables: Sequence[str], records: DataFrame) -> DataFrame:
    """Flatten bronze records to one row per hour.

    This module writes one record per hour, while other loaders nest all of a response's hours in `hourly_data`.
    """
    exploded_df = records.select(
        "*", posexplode_outer("hourly_data").alias("position", "hour")
    )
    nested_columns = {
        "hour_index": col("position"),
        "hour_text": coalesce("hour.timestamp", "hour.time"),
        **{name: col("hour")[name] for name in variables},
    }
    is_nested = col("position").isNotNull()
    flat_columns = {
        name: when(is_nested, value).otherwise(col(name))
        for name, value in nested_columns.items()
    }
    return exploded_df.withColumns(flat_columns).drop("hourly_data", "position", "hour")


@json_bronze(
    WEATHER_RESPONSES,
    origin="response_id",
    breakdown={"hourly_observations": "count(*)"},
    landed_breakdown={"grid_points": "count(DISTINCT point_id)"},
    landed_where="feed = 'weather'",
    fields=f"{_RESPONSE_FIELDS}, timezone string, {_build_hourly_schema(_WEATHER_FIELDS)}",
    unpack=partial(_flatten_hourly_records, WEATHER_VARIABLES),
)
def weather(responses: DataFrame) -> DataFrame:
    """Explode each weather response into one row per hour, without deduplicating."""
    return _explode_hourly_responses(
        responses, "weather", WEATHER_VARIABLES, "timezone"
    )


@json_bronze(
    WEATHER_RESPONSES,
    origin="response_id",
    breakdown={"hourly_measurements": "count(*)"},
    landed_breakdown={"measurement_points": "count(DISTINCT point_id)"},
    landed_where="feed = 'wind'",
    fields=f"{_RESPONSE_FIELDS}, {_build_hourly_schema(_WIND_FIELDS)}",
    unpack=partial(
        _flatten_hourly_records, [*WIND_VARIABLES, "wind_power_density_80m"]
    ),
)
def wind(responses: DataFrame) -> DataFrame:
    """Explode each wind response into one row per hour and add the power density at turbine hub height (80 m)."""
    hourly_df = _explode_hourly_responses(responses, "wind", WIND_VARIABLES)
    return hourly_df.withColumn(
        "wind_power_density_80m", F.round(power_density(col("wind_speed_80m")), 2)
    )
