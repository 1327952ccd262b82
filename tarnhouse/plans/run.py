"""Execution context for a job run: resolves model inputs, refreshes stale tables and publishes results."""

import hashlib
from collections.abc import Mapping
from copy import copy
from datetime import date
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tarnhouse import __version__
from tarnhouse.plans.model import Input, Model, Setting, StoredModel, Transform
from tarnhouse.session import run_in_parallel
from tarnhouse.sources import files, raw
from tarnhouse.sources.bookmarks import read_since
from tarnhouse.sources.feeds import Feeds
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.tables import Snapshot, Table
from tarnhouse.sources.tally import Tally

# Default business date. It is never taken from the system clock, so that reruns are deterministic.
DEFAULT_AS_OF = date(2026, 7, 1)


class Run:
    """Reads a model from the lake if it is stored there, and otherwise computes it from its inputs.

    Each table records a fingerprint of its input data. If any direct or transitive input has changed, the table is
    rebuilt before it is read, unless `refreshes` is False or a required raw table is missing from the source directory.
    `substitutes` overrides raw tables with DataFrames, for data that arrives in another format, such as CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        lake_dir: str | None = None,
        as_of: date | None = None,
        substitutes: Mapping[raw.RawTable, DataFrame] | None = None,
        refreshes: bool = True,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.lake = Lake(spark, lake_dir)
        self._as_of = as_of
        self._substitutes: Mapping[Input, DataFrame] = substitutes or {}
        self._refreshes = refreshes
        self._current: set[str] = set()
        self._locks: dict[str, RLock] = {}
        self._signatures: dict[str, str | None] = {}

    @property
    def as_of(self) -> date:
        """The business date."""
        return self._as_of or DEFAULT_AS_OF

    def rows(self, source: Input, metrics: Tally | None = None) -> DataFrame:
        """Read a model, raw table or feed. Malformed feed records are skipped and counted in `metrics`."""
        match source:
            case _ if source in self._substitutes:
                return self._substitutes[source]
            case StoredModel() if self._bring_up_to_date(source):
                return source.read(self.lake, metrics)
            case Model():
                return self.compute(source, metrics)
            case Feeds():
                return source.readable(self.rows(raw.FEED_RECORDS), metrics)
            case raw.HistoryTable() if self.loaded_drops(source).exists():
                history_df = source.read(self.spark, self.source_dir)
                return history_df.unionByName(
                    self.loaded_drops(source).read().select(history_df.columns)
                )
            case _:
                return source.read(self.spark, self.source_dir)

    def new_rows(
        self, table: raw.RawTable, bookmark: dict | None
    ) -> tuple[DataFrame, dict | None]:
        """Return the rows of files that arrived after the bookmark, and the bookmark to save once they are written."""
        if table in self._substitutes:
            return self._substitutes[table], bookmark
        if self.lake.is_trial:
            return table.read(self.spark, self.source_dir), None
        return read_since(self.spark, table, self.source_dir, bookmark)

    def is_stored(self, model: Model) -> bool:
        """Return whether the model's table exists in the lake."""
        return isinstance(model, StoredModel) and model.table(self.lake).exists()

    def is_up_to_date(self, model: StoredModel) -> bool:
        """Return whether the stored table matches the current input data, model definition and business date."""
        snapshot = model.table(self.lake).snapshot()
        return (
            snapshot is not None
            and snapshot.notes.items() >= self._provenance(model).items()
        )

    def compute(self, model: Model, metrics: Tally | None = None) -> DataFrame:
        """Compute a model from its current inputs, ignoring its own stored table."""
        return model(*self._inputs(model, metrics))

    def loaded_drops(self, history_table: raw.HistoryTable) -> Table:
        """Return the lake table of history rows loaded from shop file drops. The raw table itself is read-only."""
        return self.lake.table(f"rdl/{history_table.name}")

    def signature(self, table: raw.RawTable) -> str | None:
        """Return a raw table's change-detection signature, cached on first use in this run, or None if it has no data."""
        if table.name not in self._signatures:
            self._signatures[table.name] = files.signature(
                self.spark, table.path(self.source_dir)
            )
        return self._signatures[table.name]

    def store(self, model: StoredModel, observe: Transform = lambda df: df) -> Snapshot:
        """Compute a model and write its table, along with a manifest of written and skipped records.

        `observe` is applied to the DataFrame before the write, for example to collect metrics.
        """
        with self._lock(model):
            metrics = Tally()
            incremental_run, bookmark = self._on_new_data(model, metrics)
            provenance = self._provenance(model)
            inputs = incremental_run._inputs(model, metrics)
            df = observe(model.rows_to_store(inputs, self.lake, metrics))
            snapshot = model.write(df, self.lake, bookmark=bookmark, **provenance)
            manifest_fields = {
                "folder": model.folder,
                "status": snapshot.status,
                "total_records": snapshot.rows_written,
            }
            self.lake.write_manifest(
                model.name,
                **manifest_fields,
                **model.describe_write(inputs, self.lake, metrics.totals()),
            )
            self._current.add(model.folder)
            return snapshot

    def ensure_stored(self, model: StoredModel) -> Snapshot:
        """Store a model unless the lake already has an up-to-date table for it."""
        with self._lock(model):
            return self._bring_up_to_date(model) or self.store(model)

    def publish(self, model: StoredModel) -> DataFrame:
        """Store a model and return the stored rows."""
        self.store(model)
        return model.read(self.lake)

    def _lock(self, model: StoredModel) -> RLock:
        return self._locks.setdefault(model.folder, RLock())

    def _bring_up_to_date(self, model: StoredModel) -> Snapshot | None:
        """Rebuild the model's table if it is stale and return its snapshot, or None if the table does not exist."""
        with self._lock(model):
            snapshot = model.table(self.lake).snapshot()
            if snapshot is None or model.folder in self._current or not self._refreshes:
                return snapshot
            if snapshot.notes.get("built_from") != self._fingerprint(model) and all(
                map(self._is_there, model.inputs)
            ):
                # If the run has no explicit business date, reuse the one the table was built for.
                refresh_run = copy(self)
                refresh_run._as_of = self._as_of or date.fromisoformat(
                    snapshot.notes.get("as_of") or str(DEFAULT_AS_OF)
                )
                snapshot = refresh_run.store(model)
            self._current.add(model.folder)
            return snapshot

    def _provenance(self, model: StoredModel) -> dict:
        return {
            "built_from": self._fingerprint(model),
            "defined_as": _hash_state([__version__, model.definition]),
            "as_of": str(self.as_of) if self._is_dated(model) else None,
        }

    def _is_dated(self, model: Model) -> bool:
        computed_inputs = [
            source
            for source in model.inputs
            if isinstance(source, Model) and not self.is_stored(source)
        ]
        return Setting.AS_OF in model.inputs or any(
            map(self._is_dated, computed_inputs)
        )

    def _fingerprint(self, model: Model) -> str:
        return _hash_state([self._state(source) for source in model.inputs])

    def _state(self, source: Input) -> object:
        """Return a version token that changes whenever new data would change the source's rows."""
        match source:
            case StoredModel() if snapshot := self._bring_up_to_date(source):
                return snapshot.folders
            case Model():
                return self._fingerprint(source)
            case Feeds():
                return self._state(raw.FEED_RECORDS)
            case raw.HistoryTable() if drops_snapshot := self.loaded_drops(
                source
            ).snapshot():
                return self.signature(source), drops_snapshot.folders
            case raw.RawTable() if source not in self._substitutes:
                return self.signature(source)
            case _:
                return None

    def _is_there(self, source: Input) -> bool:
        match source:
            case Model():
                return self.is_stored(source) or all(map(self._is_there, source.inputs))
            case Feeds():
                return self._is_there(raw.FEED_RECORDS)
            case raw.RawTable():
                return self.signature(source) is not None
            case _:
                return True

    def _on_new_data(
        self, model: StoredModel, metrics: Tally
    ) -> tuple["Run", dict | None]:
        """Return a run limited to the model's unprocessed data, and the bookmark to save after the write."""
        source = model.appends_from
        if source is None or self.lake.is_trial:
            return self, None
        bookmark = model.table(self.lake).notes().get("bookmark")
        if isinstance(source, raw.RawTable):
            # Cache the signature before reading, so a file that arrives in between leaves the table stale, not incorrect.
            self.signature(source)
            new_df, bookmark = self.new_rows(source, bookmark)
        else:
            folders = self.ensure_stored(source).folders
            last_read_folder = (bookmark or {}).get("folder")
            unread_folders = (
                folders[folders.index(last_read_folder) + 1 :]
                if last_read_folder in folders
                else folders
            )
            new_df = source.read(self.lake, metrics, unread_folders)
            bookmark = {"folder": folders[-1] if folders else None}
        incremental_run = copy(self)
        incremental_run._substitutes = {**self._substitutes, source: new_df}
        return incremental_run, bookmark

    def _inputs(self, model: Model, metrics: Tally | None) -> list:
        settings = {Setting.SESSION: self.spark, Setting.AS_OF: self.as_of}

        def resolve_input(source: Input):
            return (
                settings[source]
                if isinstance(source, Setting)
                else self.rows(source, metrics)
            )

        return run_in_parallel(self.spark, resolve_input, model.inputs)


def _hash_state(state: list) -> str:
    return hashlib.sha256(repr(state).encode()).hexdigest()
