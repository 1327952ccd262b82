"""Global and per-group row numbering that avoids sorting a whole table or a hot group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise

# Groups smaller than this are not worth a distributed sort.
_MIN_HOT_GROUP_ROWS = 10_000
# Any group outside the largest 1,000 holds less than 0.1% of the rows, so it is ranked with a regular window.
_MAX_HOT_GROUPS = 1_000
_SAMPLED_ROWS_PER_HOT_GROUP = 100


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, ordered by `order_by` and beginning at `start`."""
    return add_row_numbers_in_read_order(
        df.orderBy(*order_by), spark_partition_id(), output_col, start
    )


def add_row_numbers_in_read_order(
    df: DataFrame, partition_expr: Column, output_col: str, start: int = 1
) -> DataFrame:
    """Number rows by `partition_expr`, such as a sorted range or a file, then by read order within each partition.

    Each partition must be read by a single task, which numbers its rows locally. Only the first ID and row count of
    each partition are collected, to offset its numbers past those of the preceding partitions.
    """
    indexed_df = materialise(
        df.withColumns(
            {"_part": partition_expr, "_place": monotonically_increasing_id()}
        )
    )

    offsets, next_number = [], start
    for partition_id, first_row_id, row_count in sorted(
        indexed_df.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    ):
        offsets.append((partition_id, next_number - first_row_id))
        next_number += row_count

    schema = StructType([indexed_df.schema["_part"]]).add("_shift", "long")
    with_offsets_df = indexed_df.join(
        broadcast(create_literal_df(df.sparkSession, offsets, schema)), "_part"
    )
    return with_offsets_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def rank_in_groups(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    size_col: str,
    hot_group_threshold: int | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each row's 1-based row number within its group as `rank_col`, and the group's row count as `size_col`.

    `previous` adds lag columns, mapping each output column to the source column to read from the group's previous row.

    Regular groups are ranked with a window. Groups of roughly `hot_group_threshold` rows or more (by default, half the
    average shuffle partition) use a distributed sort instead. Hot groups are detected by sampling, but both strategies
    give the same exact result.
    """
    hot_group_hashes = _find_hot_group_hashes(df, key, hot_group_threshold)
    is_hot = xxhash64(*key).isin(hot_group_hashes) if hot_group_hashes else lit(False)
    previous = previous or {}
    lag_cols = {
        name: lag(source).over(Window.partitionBy(*key).orderBy(*order_by))
        for name, source in previous.items()
    }
    regular_df = _rank_by_window(
        df.filter(~is_hot), key, order_by, rank_col, size_col
    ).withColumns(lag_cols)
    if not hot_group_hashes:
        return regular_df
    return regular_df.unionByName(
        _rank_across_partitions(
            df.filter(is_hot), key, order_by, rank_col, size_col, previous
        )
    )


def _find_hot_group_hashes(
    df: DataFrame, key: Sequence[str], hot_group_threshold: int | None
) -> list[int]:
    total_rows = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_group_threshold = hot_group_threshold or max(
        _MIN_HOT_GROUP_ROWS, total_rows // num_partitions // 2
    )
    if total_rows < hot_group_threshold:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / hot_group_threshold)
    sample_counts_df = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*key).alias("hash"))
        .count()
    )
    hot_groups_df = (
        sample_counts_df.filter(col("count") >= hot_group_threshold * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_GROUPS)
    )
    return [group["hash"] for group in hot_groups_df.collect()]


def _rank_by_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    size_col: str,
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            rank_col: row_number().over(window).cast("bigint"),
            size_col: count("*").over(unbounded_window),
        }
    )


def _rank_across_partitions(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    size_col: str,
    previous: Mapping[str, str],
) -> DataFrame:
    # Break ties by source partition ID so that even large numbers of identical rows are split across range partitions.
    tagged_df = df.withColumns(
        {"_group": struct(*key), "_origin": spark_partition_id()}
    )
    numbered_df = add_row_numbers(tagged_df, [*key, *order_by, "_origin"], "_number")
    group_stats_df = numbered_df.groupBy("_group").agg(
        F.min("_number").alias("_first"), count("*").alias(size_col)
    )
    ranked_df = numbered_df.join(broadcast(group_stats_df), "_group").withColumn(
        rank_col, col("_number") - col("_first") + 1
    )
    if previous:
        lag_cols = [col(source).alias(name) for name, source in previous.items()]
        lagged_df = numbered_df.select(
            "_group", (col("_number") + 1).alias("_number"), *lag_cols
        )
        ranked_df = ranked_df.join(lagged_df, ["_group", "_number"], "left")
    return ranked_df.select(*df.columns, rank_col, size_col, *previous)
