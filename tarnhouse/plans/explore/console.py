"""Run ad hoc SQL and return a size-limited text preview of the result, or the error if it fails."""

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring

from tarnhouse.errors import SPARK_ERRORS, summary
from tarnhouse.sources.literals import create_literal_df

PREVIEW_ROWS = 500
MAX_CELL_LENGTH = 200


class PreviewResult(NamedTuple):
    """A statement's preview rows and elapsed time. On failure, `rows` contains only the `error` message."""

    rows: DataFrame
    seconds: float
    error: str | None


def preview_statement(
    spark: SparkSession, statement: str, max_rows: int = PREVIEW_ROWS
) -> PreviewResult:
    """Run a statement and return its first rows as strings, adding `row_no` and `total_rows` (the full row count)."""
    start_time = time.perf_counter()
    try:
        preview_df, error = _format_preview_rows(spark.sql(statement), max_rows), None
    except SPARK_ERRORS as exc:
        error = summary(exc)
        preview_df = create_literal_df(spark, [(error,)], "error string")
    return PreviewResult(preview_df, time.perf_counter() - start_time, error)


def _format_preview_rows(df: DataFrame, max_rows: int) -> DataFrame:
    # The result may have duplicate column names, so alias the columns by position.
    aliases = [f"cell_{index}" for index in range(len(df.columns))]
    exprs = [
        coalesce(substring(col(name).cast("string"), 1, MAX_CELL_LENGTH), lit("NULL"))
        for name in aliases
    ]
    rows = df.toDF(*aliases).limit(max_rows).select(*exprs).collect()
    total_rows = df.count() if len(rows) == max_rows else len(rows)

    schema = ", ".join(
        ["row_no int", *[f"{name} string" for name in aliases], "total_rows bigint"]
    )
    numbered_rows = [
        (row_no, *row, total_rows) for row_no, row in enumerate(rows, start=1)
    ]
    return create_literal_df(df.sparkSession, numbered_rows, schema).toDF(
        "row_no", *df.columns, "total_rows"
    )
