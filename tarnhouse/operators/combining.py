"""Join and union helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name rather than position, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was just aggregated by the join key.

    AQE splits a skewed partition only if both sides are shuffled for the join. Without the rebalance hint, the
    aggregated side would reuse its existing partitioning. It is still broadcast if it turns out to be small.
    """
    return df.join(aggregated_df.hint("rebalance"), key, how)
