"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from tarnhouse.sources import files
from tarnhouse.sources.tally import Tally

_scratch_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)
_short_lived_dfs: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that lasts until the application ends, and return its path."""
    return files.TemporaryFolder(spark, _get_scratch_root(spark), purpose).path


def materialise(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads from it.

    Besides truncating the lineage, this gives Spark accurate size statistics: a join broadcasts the result only if it
    is under the broadcast threshold, and otherwise shuffles both sides, which lets Spark split skewed partitions.
    """
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, _get_scratch_root(spark), "stage")
    rows.write.parquet(f"{folder.path}/rows")
    materialised_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _scratch_folders[materialised_df] = folder
    _short_lived_dfs.get([]).append(materialised_df)
    return materialised_df


def release(rows: DataFrame) -> None:
    """Delete the scratch table backing a `materialise` result. This is a no-op for any other DataFrame."""
    if folder := _scratch_folders.pop(rows, None):
        folder.remove()


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, release every DataFrame this thread materialised in the block. Use for repeated work like micro-batches."""
    token = _short_lived_dfs.set([])
    try:
        yield
    finally:
        for df in _short_lived_dfs.get():
            release(df)
        _short_lived_dfs.reset(token)


def materialise_with_dates(
    rows: DataFrame, *date_columns: str
) -> tuple[DataFrame, list[date]]:
    """Materialise the rows and return them with the sorted distinct dates in the given columns.

    Dates have low cardinality, so they are safe to collect to the driver.
    """
    metrics = Tally()
    materialised_df = materialise(
        metrics.watch(rows, **{name: collect_set(name) for name in date_columns})
    )
    return materialised_df, sorted(
        {day for days in metrics.totals().values() for day in days}
    )
