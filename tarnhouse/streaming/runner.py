"""Helpers for running streaming queries with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tarnhouse.sources.lake import Lake
from tarnhouse.sources.scratch import released_afterwards
from tarnhouse.sources.tables import Table

ApplyBatch = Callable[[DataFrame, int, Lake], None]


def with_state_partitions(
    spark: SparkSession, state_partitions: int | None
) -> SparkSession:
    """Return a session whose stateful streams use the given number of state store partitions.

    The default is the session's shuffle partition count. The first run fixes the count in the checkpoint, so size it
    for the expected state growth. The caller's session is not modified.
    """
    if state_partitions is None:
        return spark
    stream_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(name):
            stream_session.conf.set(name, value)
    stream_session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return stream_session


def process_available_batches(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    batch_fn: ApplyBatch,
    output_mode: str = "append",
) -> None:
    """Call `batch_fn(batch_df, batch_id, lake)` for each micro-batch of data that is new to the stream `name`.

    Spark replays an unfinished batch after a restart, so `batch_fn` must be idempotent.
    """

    def apply_in_batch_session(batch_df: DataFrame, batch_id: int) -> None:
        with released_afterwards():
            batch_fn(batch_df, batch_id, Lake(batch_df.sparkSession, lake.root))

    run_until_caught_up(
        stream_df.writeStream.foreachBatch(apply_in_batch_session).outputMode(
            output_mode
        ),
        lake,
        name,
    )


def run_until_caught_up(writer: DataStreamWriter, lake: Lake, name: str) -> None:
    """Resume the stream `name` from its checkpoint and block until all available data is written."""
    query = (
        writer.option("checkpointLocation", f"{lake.root}/_progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's latest commit recorded this `batch_id`, meaning the batch is being replayed."""
    return table.notes().get("batch_id") == batch_id
