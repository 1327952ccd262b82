"""Streaming upserts and daily aggregation of weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tarnhouse.operators.upsert import upsert
from tarnhouse.plans.opendata.ingest.forecasts import weather
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.plans.opendata.staging import timed_hours
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import WEATHER_RESPONSES
from tarnhouse.sources.scratch import materialise_with_dates
from tarnhouse.streaming.runner import process_available_batches

FACT = TABLES["fact_weather_observation"].spec

LIVE_FACT = "odl/fact/fact_weather_observation_live"
READINGS = "odl/weather_readings"
DAILY_OUTLOOK = "adl/weather_daily_outlook"


def _parse_hourly_readings(responses_df: DataFrame) -> DataFrame:
    return FACT.conform(timed_hours(weather(responses_df)))


def stream_weather_fact_upsert(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new responses into a live copy of the hourly weather fact, rewriting only the changed date partitions.

    Each row records its source response, so a late-arriving older response never overwrites a newer one. The table
    stores all measures; only the main ones are returned.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int, lake: Lake) -> None:
        upsert(lake.table(LIVE_FACT, FACT.partition_by), batch_df, FACT.key, FACT.order)

    lake = Lake(spark, lake_dir)
    hourly_df = _parse_hourly_readings(
        WEATHER_RESPONSES.read_stream(spark, source_dir, files_per_batch)
    )
    process_available_batches(hourly_df, lake, "weather_fact", upsert_batch)
    measure_columns = [
        "temperature_2m_c",
        "precipitation_mm",
        "wind_speed_10m_ms",
        "weather_code",
    ]
    return (
        lake.table(LIVE_FACT)
        .read(hourly_df.schema)
        .select(*FACT.key, "response_id", *measure_columns)
    )


def stream_weather_daily_windows(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a provisional daily outlook per station over all distinct readings, regardless of arrival order.

    Exact duplicates count once and revised readings count separately, so the outlook shows the range across all
    forecasts. The stream is stateless, has no watermark and drops no late data: readings are partitioned by date, and
    each batch re-aggregates only the dates it contains.
    """
    lake = Lake(spark, lake_dir)
    hourly_df = _parse_hourly_readings(
        WEATHER_RESPONSES.read_stream(spark, source_dir, files_per_batch)
    )
    readings = hourly_df.select(
        *FACT.key,
        "observation_date",
        "temperature_2m_c",
        "precipitation_mm",
        "wind_gusts_10m_ms"
    )
    process_available_batches(readings, lake, "weather_daily_outlook", _update_outlook)
    return lake.table(DAILY_OUTLOOK).read(_aggregate_daily_outlook(readings).schema)


def _update_outlook(readings: DataFrame, _batch_id: int, lake: Lake) -> None:
    readings_table = lake.table(READINGS, "observation_date")
    outlook_table = lake.table(DAILY_OUTLOOK, "observation_date")
    readings, dates = materialise_with_dates(readings.distinct(), "observation_date")
    readings_table.append(
        readings.subtract(readings_table.read_dates(dates))
        if readings_table.exists()
        else readings
    )
    outlook_table.replace_partitions(
        _aggregate_daily_outlook(readings_table.read_dates(dates)), dates
    )


def _aggregate_daily_outlook(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_point_id", "observation_date").agg(
        count("*").alias("readings"),
        F.min("temperature_2m_c").alias("min_temperature_c"),
        F.max("temperature_2m_c").alias("max_temperature_c"),
        F.max("precipitation_mm").alias("max_hourly_precipitation_mm"),
        F.max("wind_gusts_10m_ms").alias("max_gust_ms"),
    )
