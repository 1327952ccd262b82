"""Streaming deduplication of aircraft positions from airspace snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from tarnhouse.functions.parsing import from_epoch_seconds
from tarnhouse.operators.ranking import earliest_per_key
from tarnhouse.plans.opendata.ingest.aircraft import AIR_STATE_FEEDS, air_traffic
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.plans.opendata.staging import timed_positions
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import FEED_RECORDS, to_ddl
from tarnhouse.sources.scratch import materialise_with_dates
from tarnhouse.sources.tally import Tally
from tarnhouse.streaming.runner import process_available_batches

FACT = TABLES["fact_flight_movement"].spec

POSITIONS = "odl/fact/flight_positions_live"

MAX_DELAY = "INTERVAL 96 HOURS"

_SHOWN = {
    "icao24": "string",
    "snapshot_timestamp": "timestamp_ntz",
    "callsign": "string",
    "longitude": "double",
    "latitude": "double",
    "velocity_ms": "double",
}


def stream_flight_dedup(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append deduplicated aircraft positions, dropping snapshots ingested more than 96 hours after their event time.

    The stream is stateless. Each batch is anti-joined against the stored partitions for its snapshot dates, which the
    lateness threshold limits to a few days. Unlike with a watermark, lateness is based on each record's own ingestion
    time, so neither file order nor a sender's clock skew can cause other rows to be dropped. Each batch's manifest
    counts its late and malformed records.
    """
    lake = Lake(spark, lake_dir)
    process_available_batches(
        FEED_RECORDS.read_stream(spark, source_dir, files_per_batch),
        lake,
        "flight_positions",
        _append_new_positions,
    )
    return lake.table(POSITIONS).read(to_ddl(_SHOWN)).select(*_SHOWN)


def _append_new_positions(feed_records: DataFrame, batch_id: int, lake: Lake) -> None:
    metrics = Tally()
    is_late = col("ingested_at") > from_epoch_seconds("air_states.time") + expr(
        MAX_DELAY
    )
    snapshots_df = metrics.watch(
        AIR_STATE_FEEDS.readable(feed_records, metrics), late_records=count_if(is_late)
    )
    conformed_df = FACT.conform(
        timed_positions(air_traffic(snapshots_df.filter(~is_late)))
    )
    positions_df = earliest_per_key(conformed_df, FACT.key, FACT.order)

    table = lake.table(POSITIONS, FACT.partition_by)
    if table.exists():
        positions_df, dates = materialise_with_dates(positions_df, FACT.partition_by)
        positions_df = positions_df.join(table.read_dates(dates), FACT.key, "left_anti")
    commit = table.append(positions_df.select(*FACT.columns))
    lake.write_manifest(
        "flight_positions",
        batch_id=batch_id,
        total_records=commit.rows_written,
        **metrics.totals()
    )
