"""Declarative data quality checks. They count failing rows but never remove them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, datediff, greatest, lit
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from tarnhouse.errors import SPARK_ERRORS, summary
from tarnhouse.operators.combining import union_all
from tarnhouse.session import run_in_parallel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality check on a model's columns. `parent` is the referenced (model, column) of a foreign key check."""

    model: str
    test: str
    columns: tuple[str, ...]
    severity: str = "error"
    at_least: float | None = None
    values: tuple[str, ...] | None = None
    parent: tuple[str, str] | None = None

    @property
    def column(self) -> Column:
        """The column under test, for single-column checks."""
        return col(self.columns[0])


class CheckResult(NamedTuple):
    """The result of a check. `status` is 'pass', 'fail', or 'error' if the check could not run."""

    model: str
    test: str
    column_name: str
    severity: str
    failures: int | None
    status: str


RESULT_SCHEMA = "model string, test string, column_name string, severity string, failures bigint, status string"


def _count_missing_days(check: Check) -> Column:
    return (
        datediff(F.max(check.column), F.min(check.column))
        + 1
        - count_distinct(check.column)
    )


# Row-level tests. Nulls fail only `not_null`.
_ROW_TESTS: dict[str, Callable[[Check], Column]] = {
    "not_null": lambda check: count_if(check.column.isNull()),
    "accepted_range": lambda check: count_if(check.column < check.at_least),
    "accepted_values": lambda check: count_if(~check.column.isin(*check.values)),
}

# The column type that each row-level test supports without a cast.
_ROW_TEST_TYPES = {
    "not_null": DataType,
    "accepted_range": NumericType,
    "accepted_values": StringType,
}

# Tests expressed as a single aggregate, so they can all share one scan of the model.
_AGGREGATE_TESTS = _ROW_TESTS | {
    "no_gaps": _count_missing_days,
    "coverage": lambda check: greatest(
        int(check.at_least) - count_distinct(check.column), lit(0)
    ),
}

TESTS = (*_AGGREGATE_TESTS, "unique", "relationships")


def get_checked_columns(checks: Sequence[Check]) -> dict[str, set[str]]:
    """Return the columns that the checks read, keyed by model."""
    columns: dict[str, set[str]] = {}
    for check in checks:
        columns.setdefault(check.model, set()).update(check.columns)
        if check.parent:
            columns.setdefault(check.parent[0], set()).add(check.parent[1])
    return columns


def build_row_failure_counts(
    checks: Sequence[Check], schema: StructType
) -> dict[Check, Column]:
    """Build a failure count expression for each row-level check, for use as an observed metric during a write.

    Checks whose column is missing from `schema` or would need a cast are skipped, since they could fail the write.
    """
    types = {field.name: field.dataType for field in schema}
    return {
        check: _ROW_TESTS[check.test](check)
        for check in checks
        if check.test in _ROW_TESTS and not check.parent
        if isinstance(types.get(check.columns[0]), _ROW_TEST_TYPES[check.test])
    }


def run_checks(
    checks: Sequence[Check],
    models: dict[str, DataFrame],
    known_failures: Mapping[Check, int] | None = None,
) -> list[CheckResult]:
    """Run checks on the named DataFrames and log those that do not pass. Failures and errors do not stop other checks.

    Checks with a precomputed count in `known_failures` are reported without being run again.
    """
    if not checks:
        return []
    failures = dict(known_failures or {})
    groups: dict[object, list[Check]] = {}
    for check in checks:
        if check not in failures:
            groups.setdefault(_get_check_group_key(check), []).append(check)

    spark = models[checks[0].model].sparkSession
    for counts in run_in_parallel(
        spark, lambda group: _run_check_group(group, models), groups.values()
    ):
        failures |= counts
    return [_build_result(check, failures[check]) for check in checks]


def _get_check_group_key(check: Check) -> object:
    """Return a key shared by checks that run as one query: all uniqueness checks, or one model's aggregate checks."""
    if check.test == "unique":
        return "unique"
    return (
        ("aggregates", check.model)
        if check.test in _AGGREGATE_TESTS and check.parent is None
        else check
    )


def _run_check_group(
    checks: list[Check], models: dict[str, DataFrame]
) -> dict[Check, int | None]:
    try:
        counts = _count_failures(checks, models).collect()[0]
        return {check: count or 0 for check, count in zip(checks, counts, strict=True)}
    except SPARK_ERRORS as error:
        if len(checks) > 1:
            return {check: _run_check_group([check], models)[check] for check in checks}
        log.error("%s could not run: %s", checks[0], summary(error))
        return {checks[0]: None}


def _count_failures(checks: list[Check], models: dict[str, DataFrame]) -> DataFrame:
    """Return a single-row DataFrame with one failure count column per check."""
    first_check = checks[0]
    df = models[first_check.model]
    if first_check.test == "unique":
        duplicates = union_all(
            _find_duplicate_keys(models[check.model], check.columns).select(
                lit(index).alias("test")
            )
            for index, check in enumerate(checks)
        )
        return duplicates.agg(
            *[count_if(col("test") == index) for index in range(len(checks))]
        )
    if first_check.parent:
        parent_model, parent_column = first_check.parent
        key_counts = df.groupBy(first_check.column.alias("value")).agg(
            F.count(first_check.column).alias("_rows")
        )
        parent_keys = models[parent_model].select(col(parent_column).alias("value"))
        return key_counts.join(parent_keys, "value", "left_anti").agg(F.sum("_rows"))
    return df.agg(*[_AGGREGATE_TESTS[check.test](check) for check in checks])


def _find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy(*columns).agg(F.count("*").alias("_rows"))
    has_value = reduce(or_, [col(name).isNotNull() for name in columns])
    return key_counts.filter((col("_rows") > 1) & has_value)


def _build_result(check: Check, failures: int | None) -> CheckResult:
    status = "error" if failures is None else "fail" if failures else "pass"
    result = CheckResult(
        check.model,
        check.test,
        ", ".join(check.columns),
        check.severity,
        failures,
        status,
    )
    if status == "fail":
        level = logging.ERROR if check.severity == "error" else logging.WARNING
        log.log(
            level,
            "%s.%s fails %s: %d",
            check.model,
            result.column_name,
            check.test,
            failures,
        )
    return result
