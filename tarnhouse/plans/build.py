"""Resumable builds of stored models in dependency order.

Each table's snapshot records a fingerprint of the inputs, spec and release it was built from. Models with an unchanged
fingerprint are skipped, so an interrupted build resumes and only tables downstream of new data are rebuilt.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from enum import StrEnum
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.model import Model, StoredModel
from tarnhouse.plans.run import Run
from tarnhouse.session import run_in_parallel
from tarnhouse.sources import files
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.raw import RawTable

log = logging.getLogger(__name__)

StoreFn = Callable[[StoredModel], object]


class BuildOutcome(StrEnum):
    """The result of building one model."""

    BUILT = "built"
    UP_TO_DATE = "up to date"
    FAILED = "failed"
    SKIPPED = "skipped"


class BuildError(RuntimeError):
    """Raised when models fail to build. They and their dependants keep their old tables; all others are built."""


def create_missing_table_stubs(
    spark: SparkSession, source_dir: str, *tables: RawTable
) -> dict[RawTable, DataFrame]:
    """Return an empty DataFrame for each of the raw tables that does not exist in `source_dir`."""
    missing_tables = [
        table for table in tables if not files.exists(spark, table.path(source_dir))
    ]
    return {
        table: create_literal_df(spark, [], table.schema) for table in missing_tables
    }


def select_with_downstream(
    selected: Collection[Model], models: Iterable[Model]
) -> list[Model]:
    """Return the `models` that are in `selected` or depend on a selected model, directly or transitively."""
    return [
        model
        for model in models
        if model in selected or not model.upstream().isdisjoint(selected)
    ]


def build(
    run: Run,
    name: str,
    *stages: Sequence[StoredModel],
    force: bool = False,
    store: StoreFn | None = None,
) -> dict[str, BuildOutcome]:
    """Build the stale models in each stage, or all models if `force` is set.

    A model that fails keeps its old table and its dependants are skipped. `BuildError` is raised once everything else
    is done. The outcomes are also written to a manifest under `name`. `store`, if given, overrides `run.store`.
    """
    outcomes: dict[str, BuildOutcome] = {}

    def build_model(model: StoredModel) -> None:
        if any(
            outcomes.get(parent.name) == BuildOutcome.FAILED
            for parent in model.upstream()
        ):
            outcomes[model.name] = BuildOutcome.SKIPPED
        else:
            outcomes[model.name] = _build_if_stale(
                run, model, force, store or run.store
            )

    for stage in stages:
        sorter = TopologicalSorter(
            {model: model.upstream().intersection(stage) for model in stage}
        )
        sorter.prepare()
        while sorter.is_active():
            ready = sorter.get_ready()
            run_in_parallel(run.spark, build_model, ready)
            sorter.done(*ready)

    failed = sorted(
        model_name
        for model_name, outcome in outcomes.items()
        if outcome == BuildOutcome.FAILED
    )
    run.lake.write_manifest(name, status="FAILED" if failed else "OK", models=outcomes)
    if failed:
        raise BuildError(f"{name} could not build: {', '.join(failed)}")
    return outcomes


def _build_if_stale(
    run: Run, model: StoredModel, force: bool, store: StoreFn
) -> BuildOutcome:
    try:
        if not force and run.is_up_to_date(model):
            return BuildOutcome.UP_TO_DATE
        store(model)
        return BuildOutcome.BUILT
    except Exception:
        log.exception("%s failed", model.name)
        return BuildOutcome.FAILED
