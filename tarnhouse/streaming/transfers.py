"""Streaming alerts from transfer events.

Events can arrive out of order with unbounded delay, so an invoice's status is derived from its full event history. One
stream appends events to a log, tagged with their ingestion date. A second reads that log and keeps each invoice's dates
in keyed state. Each batch therefore reads only its invoices' dates, and overwrites only the alerts for those months.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, trunc
from pyspark.sql.types import StructType

from tarnhouse.functions.dates import is_date_in, get_month_starts
from tarnhouse.plans.audit.transfers import (
    TRANSFER_FEEDS,
    build_alerts,
    build_invoices,
    transfer_events,
)
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import FEED_RECORDS
from tarnhouse.sources.scratch import materialise
from tarnhouse.streaming.runner import (
    process_available_batches,
    run_until_caught_up,
    with_state_partitions,
)

EVENT_LOG = "audit/transfer_event_log"
STANDING_ALERTS = "audit/standing_transfer_alerts"

_ALERT = """invoice_id string, session string, attempts int, max_retry int, reason string, alerted_at timestamp_ntz,
    month date"""


def stream_transfer_alerts(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain one alert per invoice that has exhausted its retries, and clear it if the invoice's status changes."""
    lake = Lake(spark, lake_dir)
    log_path = f"{lake.root}/{EVENT_LOG}"
    events_df = transfer_events(
        TRANSFER_FEEDS.readable(
            FEED_RECORDS.read_stream(spark, source_dir, files_per_batch)
        )
    )
    events_df = events_df.withColumn("day", col("ingested_at").cast("date")).withColumn(
        "month", trunc("day", "month")
    )
    log_writer = (
        events_df.writeStream.format("parquet")
        .partitionBy("month")
        .option("path", log_path)
    )
    run_until_caught_up(log_writer, lake, "transfer_event_log")

    log_df = (
        with_state_partitions(spark, state_partitions)
        .readStream.schema(events_df.schema)
        .parquet(log_path)
    )
    invoices_df = log_df.groupBy("invoice_id").agg(
        collect_set("day").alias("days"), F.max("month").alias("month")
    )
    process_available_batches(
        invoices_df,
        lake,
        "alerts_by_invoice",
        partial(_update_alerts, log_schema=events_df.schema),
        "update",
    )
    return lake.table(STANDING_ALERTS).read(_ALERT).drop("month")


def _update_alerts(
    touched: DataFrame, _batch_id: int, lake: Lake, log_schema: StructType
) -> None:
    touched = materialise(touched)
    affected_days = [
        row[0] for row in touched.select(explode("days")).distinct().collect()
    ]
    month_filter = is_date_in("month", get_month_starts(affected_days))
    log_df = lake.spark.read.schema(log_schema).parquet(f"{lake.root}/{EVENT_LOG}")
    events_df = log_df.filter(month_filter & is_date_in("day", affected_days)).join(
        touched, "invoice_id", "left_semi"
    )
    updated_alerts_df = build_alerts(build_invoices(events_df)).join(
        touched.drop("days"), "invoice_id"
    )

    alerts_table = lake.table(STANDING_ALERTS, "month")
    unchanged_alerts_df = (
        alerts_table.read(_ALERT)
        .filter(month_filter)
        .join(touched, "invoice_id", "left_anti")
    )
    alerts_table.replace_partitions(
        unchanged_alerts_df.unionByName(updated_alerts_df),
        get_month_starts(affected_days),
    )
