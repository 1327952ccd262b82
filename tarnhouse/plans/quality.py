"""Run data quality tests on models and store the results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarnhouse.operators.checks import (
    RESULT_SCHEMA,
    Check,
    run_checks,
    get_checked_columns,
)
from tarnhouse.plans.model import Input, Model
from tarnhouse.plans.run import Run
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise
from tarnhouse.specs import validate_choice


def store_test_results(
    run: Run,
    checks: Sequence[Check],
    sources: Mapping[str, Input],
    name: str,
    counted: Mapping[Check, int] | None = None,
) -> DataFrame:
    """Run checks on the named sources, overwrite the table `quality/<name>` with the results, and return it.

    A model that is not stored in the lake is materialised once for all its checks, with only the columns they read.
    Checks with a precomputed failure count in `counted` are reported without being rerun.
    """
    columns_by_source = get_checked_columns(checks)

    def load_source(source_name: str) -> DataFrame:
        validate_choice("the tested model", source_name, sources)
        source = sources[source_name]
        df = run.rows(source)
        if isinstance(source, Model) and not run.is_stored(source):
            checked_columns = [
                column
                for column in df.columns
                if column in columns_by_source[source_name]
            ]
            return materialise(df.select(checked_columns)) if checked_columns else df
        return df

    source_dfs = dict(
        zip(
            columns_by_source,
            run_in_parallel(run.spark, load_source, columns_by_source),
            strict=True,
        )
    )
    results = run_checks(checks, source_dfs, counted)
    table = run.lake.table(f"quality/{name}")
    table.replace(create_literal_df(run.spark, results, RESULT_SCHEMA))
    return table.read()
