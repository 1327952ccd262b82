"""Warehouse-wide jobs, which read the raw tables in `source_dir` and the lake in `lake_dir`."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.build import BuildOutcome, build, select_with_downstream
from tarnhouse.plans.model import Model, StoredModel
from tarnhouse.plans.quality import store_test_results
from tarnhouse.plans.run import Run
from tarnhouse.plans.sharing import CachingRun, find_shared_views
from tarnhouse.plans.warehouse import diagnostics, exports, layers, raw_tests
from tarnhouse.plans.warehouse.refresh import (
    load_checks,
    register_raw_view,
    store_and_count_failures,
)
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.raw import AD_REPORTS, BRANDS

# Default reporting date for exports and freshness diagnostics.
DEFAULT_REPORT_DATE = date(2026, 7, 5)

_TESTABLE = layers.MODELS | {BRANDS.name: BRANDS}


def warehouse_daily_build(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    select: Sequence[str] = (),
    downstream: bool = False,
) -> DataFrame:
    """Refresh and test the warehouse, and return the row count of each model.

    Tables with unchanged inputs are skipped, so an interrupted build can be resumed by rerunning it. `select` forces a
    rebuild of only the named models, plus their dependents if `downstream` is set. Test results are written to
    `quality/daily_build` and `quality/raw_layer`; test failures do not block any model.
    """
    models = [*layers.VIEWS, *layers.LOOKUP_TABLES, *layers.TABLES]
    if select:
        selected_models = [layers.get_model(name) for name in select]
        models = (
            select_with_downstream(selected_models, models)
            if downstream
            else selected_models
        )

    tables = [model for model in models if isinstance(model, StoredModel)]
    checks = [
        check for check in load_checks() if layers.MODELS.get(check.model) in tables
    ]
    failure_counts = {}

    def store_model(model: StoredModel) -> None:
        failure_counts.update(store_and_count_failures(run, model, checks))

    with CachingRun(
        spark,
        source_dir,
        lake_dir,
        refreshes=not select,
        shared=find_shared_views(tables),
    ) as run:
        outcomes = build(
            run, "warehouse_daily_build", tables, force=bool(select), store=store_model
        )
    test_suites = [
        partial(
            store_test_results, run, checks, _TESTABLE, "daily_build", failure_counts
        )
    ]
    if not select:
        test_suites.append(
            partial(raw_tests.store_results, run, raw_tests.load_raw_tests())
        )
    run_in_parallel(spark, call, test_suites)
    tested_row_counts = {} if select else raw_tests.rows_tested(run)

    def register_and_summarise(model: Model) -> tuple:
        if not isinstance(model, StoredModel):
            df = register_raw_view(run, model)
            return (
                model.name,
                "rdl",
                "view",
                (
                    tested_row_counts[model.name]
                    if model.name in tested_row_counts
                    else df.count()
                ),
            )
        snapshot = model.table(run.lake).snapshot()
        if outcomes[model.name] == BuildOutcome.UP_TO_DATE:
            run.lake.name_in_catalog(model.layer, model.name, snapshot)
        return model.name, model.layer, "table", snapshot.rows_written

    summary_rows = run_in_parallel(
        spark,
        register_and_summarise,
        [model for model in models if model not in layers.LOOKUP_TABLES],
    )
    return create_literal_df(
        spark,
        summary_rows,
        "model string, layer string, materialized string, row_count bigint",
    )


def warehouse_test_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    spec_path: str | None = None,
) -> DataFrame:
    """Test the keys, values and relationships of the dimensions and facts, and write the results to `quality/core`."""
    checks = load_checks(["core"], spec_path)
    return store_test_results(
        Run(spark, source_dir, lake_dir), checks, _TESTABLE, "core"
    )


def raw_layer_test_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    spec_path: str | None = None,
) -> DataFrame:
    """Test every brand's loads for repeated records and missing days, into the table `quality/raw_layer`."""
    return raw_tests.store_results(
        Run(spark, source_dir, lake_dir), raw_tests.load_raw_tests(spec_path)
    )


def mart_test_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    spec_path: str | None = None,
) -> DataFrame:
    """Test the grain, continuity and plausibility of the marts, and write the results to `quality/marts`."""
    checks = load_checks(["continuity", "marts"], spec_path)
    return store_test_results(
        Run(spark, source_dir, lake_dir), checks, _TESTABLE, "marts"
    )


def warehouse_export(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    export_dir: str | None = None,
    export_date: date = DEFAULT_REPORT_DATE,
    spec_path: str | None = None,
) -> DataFrame:
    """Export the configured models, without PII, to <layer>/<model>/<date> and return a summary of each export.

    Output goes under `export_dir`, which defaults to `exports` in the lake. A rerun replaces only that date's exports.
    """
    run = Run(spark, source_dir, lake_dir)

    def export_model(spec: exports.ExportSpec) -> tuple:
        folder = f"{spec.layer}/{spec.model.name}/{export_date}"
        df = spec.select(run.rows(spec.model))
        exported_df = exports.write_export(
            df, export_dir or f"{run.lake.root}/exports", folder
        )
        return (
            spec.model.name,
            spec.layer,
            folder,
            exported_df.count(),
            len(exported_df.columns),
        )

    summary_rows = run_in_parallel(
        spark, export_model, exports.load_export_specs(spec_path)
    )
    schema = (
        "model string, layer string, folder string, row_count bigint, column_count int"
    )
    return create_literal_df(spark, summary_rows, schema)


def history_duplicate_keys(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find shop records duplicated within an ingest date, distinguishing exact duplicates from conflicts."""
    return Run(spark, source_dir, lake_dir).rows(diagnostics.history_duplicate_keys)


def history_load_diagnostics(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Report version counts and null keys in the shop records, and each brand's data freshness on `as_of`."""
    return Run(spark, source_dir, lake_dir, as_of).rows(
        diagnostics.history_load_diagnostics
    )


def date_gap_report(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find gaps in ingest dates and business dates, per table and brand."""
    return Run(spark, source_dir, lake_dir).rows(diagnostics.date_gap_report)


def orphan_orders(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the buyers missing from the customer dimension, with the cause and the affected revenue."""
    return Run(spark, source_dir, lake_dir).rows(diagnostics.orphan_orders)


def ad_restatement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the spend overcounted because the fact tables retain all duplicate and restated ad lines."""
    return diagnostics.ad_restatement_report(AD_REPORTS.read(spark, source_dir))
