"""Top-k selection and deduplication, per key or across a whole table.

Spark also applies a rank limit on the map side, so each task shuffles at most `k` rows per key and hot keys do not
cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    max_by,
    monotonically_increasing_id,
    struct,
)


def top_k_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key, numbered from 1 in `rank_col`. Null keys form one group."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. The result is deterministic if `order_by` leaves no ties between distinct rows."""
    return top_k_per_key(rows, key, order_by, 1, "_rank").drop("_rank")


def latest(
    rows: DataFrame, key: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest values in the `by` columns for each key. Nulls sort lowest."""
    return first_per_key(rows, key, [desc_nulls_last(name) for name in by])


def earliest_per_key(
    rows: DataFrame, key: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest values in the `by` columns for each key. Nulls sort lowest."""
    return first_per_key(rows, key, [asc_nulls_first(name) for name in by])


def latest_values(rows: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Like `latest`, but take the `by` columns from each key's earliest row to record when it was first seen."""
    value_cols = [name for name in rows.columns if name not in (*key, *by)]
    aggregated_df = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*by)).alias("_latest"),
        F.min(struct(*by)).alias("_earliest"),
    )
    return aggregated_df.select(*key, "_latest.*", "_earliest.*")


def top_k_with_rank(sorted_df: DataFrame, k: int, rank_col: str) -> DataFrame:
    """Return the first `k` rows of a sorted DataFrame, numbered from 1. Only those rows are moved to one partition."""
    return (
        sorted_df.limit(k)
        .coalesce(1)
        .withColumn(rank_col, (monotonically_increasing_id() + 1).cast("int"))
    )
