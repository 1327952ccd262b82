"""Parquet tables with atomic, snapshot-based commits.

Each write goes to its own folder and is committed by writing a small snapshot file that lists the table's folders. A
failed run therefore leaves the previous version intact, and a table can be overwritten by a query that reads from it:

    fact_orders/write=w3f2a.../part-*.parquet
    fact_orders/_snapshots/00000007.json

Concurrent writers are not supported. Files are never deleted: `retired_folders` are left to the storage retention policy.
"""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tarnhouse.functions.dates import is_date_in
from tarnhouse.sources import files
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.tally import Tally


@dataclass(frozen=True)
class Snapshot:
    """The state of a table after a commit."""

    number: int
    folders: list[str]
    schema: dict
    rows_written: int
    notes: dict

    @property
    def status(self) -> str:
        """'OK', or 'EMPTY' if the write had no rows."""
        return "OK" if self.rows_written else "EMPTY"


@dataclass(frozen=True)
class Table:
    """A table at `path`, optionally partitioned by a date column. Each write stores `notes` as commit metadata.

    Rows are rebalanced by the partition column before writing, unless `clustered` indicates that the caller already
    did so. Rebalancing avoids small files while still splitting partitions that are too large for one task.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    clustered: bool = False

    def snapshot(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table does not exist."""
        snapshot_path = self._latest_snapshot_file()
        return (
            Snapshot(**files.read_json(self.spark, snapshot_path))
            if snapshot_path
            else None
        )

    def notes(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if the table does not exist."""
        return snapshot.notes if (snapshot := self.snapshot()) else {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest_snapshot_file() is not None

    def read(
        self,
        schema_if_missing: StructType | str | None = None,
        folders: list[str] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or only `folders`. With `schema_if_missing`, a missing table is read as empty."""
        if snapshot := self.snapshot():
            return self._read(
                snapshot.folders if folders is None else folders, snapshot.schema
            )
        if schema_if_missing is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return create_literal_df(self.spark, [], schema_if_missing)

    def read_last_append(self) -> DataFrame:
        """Read the rows added by the last `append`."""
        snapshot = self.snapshot()
        return self._read(
            snapshot.folders[-1:] if snapshot.rows_written else [], snapshot.schema
        )

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the given date partitions."""
        return self.read().filter(is_date_in(self.partition_by, dates))

    def replace(self, df: DataFrame, keep_if_empty: bool = False, **notes) -> Snapshot:
        """Overwrite the table with `df`. With `keep_if_empty`, an empty `df` leaves the existing rows in place."""
        previous = self.snapshot()
        folder, row_count = self._write(df)
        if previous and keep_if_empty and not row_count:
            return self._commit(previous, previous.folders, previous.schema, 0, notes)
        return self._commit(previous, [folder], df.schema.jsonValue(), row_count, notes)

    def append(self, df: DataFrame, **notes) -> Snapshot:
        """Append `df` to the table."""
        previous = self.snapshot()
        folder, row_count = self._write(df)
        folders = (previous.folders if previous else []) + (
            [folder] if row_count else []
        )
        return self._commit(previous, folders, df.schema.jsonValue(), row_count, notes)

    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        among: Column | str = "true",
        **notes,
    ) -> Snapshot:
        """Append rows whose key is absent from the existing rows that match `among`, so retries are idempotent."""
        if self.exists():
            df = df.join(
                self.read().filter(among).select(*key_columns),
                list(key_columns),
                "left_anti",
            ).select(df.columns)
        return self.append(df, **notes)

    def replace_partitions(
        self, df: DataFrame, dates: Iterable[date], **notes
    ) -> Snapshot:
        """Overwrite the given date partitions with `df`, without rewriting any other partition."""
        previous = self.snapshot()
        folder, row_count = self._write(df)
        replaced_suffixes = tuple(f"/{self.partition_by}={day}" for day in dates)
        retained = [
            partition
            for partition in self.leaf_folders()
            if not partition.endswith(replaced_suffixes)
        ]
        return self._commit(
            previous,
            retained + self._partitions(folder),
            df.schema.jsonValue(),
            row_count,
            notes,
        )

    def leaf_folders(self) -> list[str]:
        """List the folders that directly contain the latest snapshot's data files."""
        folders = snapshot.folders if (snapshot := self.snapshot()) else []
        return (
            [leaf for folder in folders for leaf in self._partitions(folder)]
            if self.partition_by
            else folders
        )

    def retired_folders(self) -> list[str]:
        """List the folders the latest snapshot does not reference: superseded, failed or in-progress writes."""
        snapshot = self.snapshot()
        active_folders = {
            folder.partition("/")[0]
            for folder in (snapshot.folders if snapshot else [])
        }
        write_paths = files.glob_paths(self.spark, f"{self.path}/write=*")
        return [
            path
            for path in write_paths
            if posixpath.basename(path) not in active_folders
        ]

    def _latest_snapshot_file(self) -> str | None:
        return files.find_last_match(self.spark, f"{self.path}/_snapshots/*.json")

    def _read(self, folders: list[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            schema.names
        )

    def _partitions(self, folder: str) -> list[str]:
        if f"/{self.partition_by}=" in folder:
            return [folder]
        paths = files.glob_paths(
            self.spark, f"{self.path}/{folder}/{self.partition_by}=*"
        )
        return [f"{folder}/{posixpath.basename(path)}" for path in paths]

    def _write(self, df: DataFrame) -> tuple[str, int]:
        folder = f"write=w{files.generate_unique_name()}"
        if self.partition_by and not self.clustered:
            df = df.hint("rebalance", self.partition_by)
        metrics = Tally()
        metrics.watch(df, written=count("*")).write.parquet(
            f"{self.path}/{folder}", partitionBy=self.partition_by
        )
        return folder, metrics.totals()["written"]

    def _commit(
        self,
        previous: Snapshot | None,
        folders: list[str],
        schema: dict,
        row_count: int,
        notes: dict,
    ) -> Snapshot:
        snapshot = Snapshot(
            previous.number + 1 if previous else 1, folders, schema, row_count, notes
        )
        files.write_json(
            self.spark,
            f"{self.path}/_snapshots/{snapshot.number:08d}.json",
            asdict(snapshot),
        )
        return snapshot
