"""Streaming sliding-window aggregation of web sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, hour, lit, trunc, window

from tarnhouse.functions.dates import is_date_in
from tarnhouse.functions.parsing import or_zero
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import WEB_SESSIONS
from tarnhouse.sources.scratch import materialise_with_dates
from tarnhouse.sources.tally import Tally
from tarnhouse.streaming.runner import process_available_batches, is_batch_committed

WINDOW_TOTALS = "adl/session_window_totals"

WINDOW_HOURS, STEP_HOURS = 24, 6
MAX_DELAY_DAYS = 4

_WINDOWS = """brand string, window_start timestamp_ntz, window_end timestamp_ntz, month date, sessions bigint,
    engaged_sessions bigint, transactions bigint, revenue decimal(22,2)"""


def stream_session_windows(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain session counts and revenue per brand over 24-hour windows that slide every 6 hours.

    Sessions with no timestamp, or ingested more than 4 days late, are dropped; the manifest reports cumulative counts
    of both. No watermark is used, since one session with a bad timestamp could expire every brand's windows. The stream
    is stateless: each batch adds its totals to the stored windows and overwrites only the affected month partitions.
    """
    lake = Lake(spark, lake_dir)
    process_available_batches(
        WEB_SESSIONS.read_stream(spark, source_dir, files_per_batch),
        lake,
        "session_window_totals",
        _apply_visits_batch,
    )
    return lake.table(WINDOW_TOTALS).read(_WINDOWS).drop("month")


def _apply_visits_batch(visits: DataFrame, batch_id: int, lake: Lake) -> None:
    table = lake.table(WINDOW_TOTALS, "month")
    metrics = Tally()
    if not is_batch_committed(table, batch_id):
        is_late = (
            datediff("ingest_date", col("session_timestamp").cast("date"))
            > MAX_DELAY_DAYS
        )
        visits = metrics.watch(
            visits, skipped_rows=count_if(is_late.isNull()), late_rows=count_if(is_late)
        )
        batch_totals_df, months = materialise_with_dates(
            _aggregate_window_totals(visits.filter(~is_late)), "month"
        )
        combined_df = (
            table.read(_WINDOWS)
            .filter(is_date_in("month", months))
            .unionByName(batch_totals_df)
        )
        totals_df = combined_df.groupBy(
            "brand", "window_start", "window_end", "month"
        ).agg(*_sum_measures())
        dropped_counts = {
            name: table.notes().get(name, 0) + count
            for name, count in metrics.totals().items()
        }
        table.replace_partitions(totals_df, months, batch_id=batch_id, **dropped_counts)
    lake.write_manifest("session_windows", **table.notes())


def _aggregate_window_totals(visits: DataFrame) -> DataFrame:
    """Compute window totals, pre-aggregating per slide interval so each session is summed once, not once per window."""
    event_time = col("session_timestamp")
    step_offset = (hour(event_time) - hour(event_time) % STEP_HOURS).cast(
        "interval hour"
    )
    measures_df = visits.withColumns(
        {"sessions": lit(1), "engaged_sessions": col("is_engaged_session").cast("int")}
    )
    steps_df = measures_df.groupBy(
        "brand",
        (event_time.cast("date").cast("timestamp_ntz") + step_offset).alias("step"),
    ).agg(*_sum_measures())
    windows_df = steps_df.groupBy(
        "brand", window("step", f"{WINDOW_HOURS} hours", f"{STEP_HOURS} hours")
    ).agg(*_sum_measures())
    start = col("window.start")
    end = col("window.end")
    window_columns = {
        "window_start": start,
        "window_end": end,
        "month": trunc(start.cast("date"), "month"),
    }
    return windows_df.withColumns(window_columns).drop("window")


def _sum_measures() -> list[Column]:
    counts = [
        or_zero(F.sum(name)).alias(name)
        for name in ("sessions", "engaged_sessions", "transactions")
    ]
    return [*counts, or_zero(F.sum("revenue")).cast("decimal(22,2)").alias("revenue")]
