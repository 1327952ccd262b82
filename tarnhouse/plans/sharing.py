"""Caching for models that are read by multiple tables in a build."""

from collections import Counter
from collections.abc import Collection, Iterable
from threading import Lock
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tarnhouse.plans.model import Input, Model, StoredModel
from tarnhouse.plans.run import Run
from tarnhouse.sources.scratch import materialise, release
from tarnhouse.sources.tally import Tally


def find_shared_views(tables: Iterable[Model]) -> list[Model]:
    """Return the views (unstored models) that are inputs to more than one of the tables."""
    consumer_counts = Counter(
        source
        for table in tables
        for source in table.inputs
        if isinstance(source, Model)
    )
    return [
        model
        for model, count in consumer_counts.items()
        if count > 1 and not isinstance(model, StoredModel)
    ]


class CachingRun(Run):
    """A run that caches each `shared` model on first read, for the duration of a `with` block.

    Caching helps for parsed or aggregated data, but not for tables already stored as typed Parquet. Nothing needs to
    fit in memory: views are materialised to scratch tables, and a stored model's parsed rows are persisted to executor
    disk, so Spark recomputes them if an executor is lost.
    """

    def __init__(self, *args, shared: Collection[Model], **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self._shared = {model: Lock() for model in shared}
        self._kept: dict[Model, tuple[DataFrame, dict]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for df, _ in self._kept.values():
            df.unpersist()
            release(df)
        self._shared.clear()

    def rows(self, source: Input, metrics: Tally | None = None) -> DataFrame:
        if source not in self._shared or source in self._substitutes:
            return super().rows(source, metrics)
        with self._shared[source]:
            if source not in self._kept:
                self._kept[source] = self._keep(source)
        df, skipped_counts = self._kept[source]
        return (
            metrics.watch(
                df, **{name: lit(count) for name, count in skipped_counts.items()}
            )
            if metrics
            else df
        )

    def _keep(self, model: Model) -> tuple[DataFrame, dict]:
        """Cache a model and return its DataFrame with the malformed record counts, which every consumer reports."""
        metrics = Tally()
        df = super().rows(model, metrics)
        if not isinstance(model, StoredModel):
            # Spark does not coalesce the small partitions of a cached aggregate, so consumers would write tiny files.
            return materialise(df), metrics.totals()
        df.persist(StorageLevel.DISK_ONLY)
        try:
            # Populate the cache eagerly; otherwise concurrent consumers would each compute the uncached partitions.
            df.select().write.format("noop").mode("append").save()
            return df, metrics.totals()
        except Exception:
            df.unpersist()
            raise
