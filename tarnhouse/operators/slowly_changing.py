"""Slowly changing dimensions (SCD): Type 1 overwrites attributes, and Type 2 keeps their version history.

Stored rows record the loads they appeared in, so a replayed or late-arriving load does not overwrite a newer one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tarnhouse.functions.dates import OPEN_END_DATE, date_literal
from tarnhouse.operators.combining import union_all
from tarnhouse.operators.numbering import add_row_numbers
from tarnhouse.operators.ranking import latest
from tarnhouse.sources.scratch import materialise


def build_validity_periods(
    snapshots_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    load_date_col: str,
) -> DataFrame:
    """Collapse consecutive loads in which a key's tracked columns are unchanged into one row per validity period.

    Comparisons are null-safe. Each row is the period's first snapshot plus `valid_from`, `valid_to` (the start of the
    next period), `is_current`, `last_loaded` and `load_days`. A key has at most one snapshot per day, so each window
    partition is bounded by the number of calendar days.
    """
    window = Window.partitionBy(*key).orderBy(load_date_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = struct(*tracked_cols)
    period_starts_df = snapshots_df.withColumns(
        {
            "_is_unchanged": content.eqNullSafe(lag(content).over(window)),
            "_load_number": row_number().over(window),
            "_load_before": lag(load_date_col).over(window),
            "_loads": count("*").over(unbounded_window),
            "_last_load": F.max(load_date_col).over(unbounded_window),
        }
    ).filter(~col("_is_unchanged"))

    next_valid_from = lead(load_date_col).over(window)
    next_load_number = coalesce(lead("_load_number").over(window), col("_loads") + 1)
    return period_starts_df.select(
        *[name for name in snapshots_df.columns if name != load_date_col],
        col(load_date_col).alias("valid_from"),
        coalesce(next_valid_from, date_literal(OPEN_END_DATE)).alias("valid_to"),
        next_valid_from.isNull().alias("is_current"),
        coalesce(lead("_load_before").over(window), "_last_load").alias("last_loaded"),
        (next_load_number - col("_load_number")).alias("load_days"),
    )


def merge_overwriting(
    stored: DataFrame | None,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Apply an SCD Type 1 merge, keeping the latest full row per key by `order`. New rows get a null surrogate key."""
    attribute_cols = [name for name in rows.columns if name not in order]
    incoming_df = rows.select(
        *attribute_cols,
        struct(*order).alias("last_loaded"),
        lit(True).alias("_is_incoming"),
    )
    combined_df = (
        incoming_df
        if stored is None
        else union_all([incoming_df, stored.drop(surrogate_key)])
    )
    latest_df = latest(combined_df, key, ["last_loaded", "_is_incoming"]).drop(
        "_is_incoming"
    )
    if stored is None:
        return latest_df.withColumn(surrogate_key, lit(None).cast("bigint"))
    return latest_df.join(stored.select(*key, surrogate_key), list(key), "left")


def merge_versions(
    stored: DataFrame | None,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Apply an SCD Type 2 merge: a change in any attribute closes the key's current version and opens a new one.

    A key that is missing from a load is not closed. The first column of `order` must be the load date, and only a key's
    last row per date is used. Each version lists its `loads`, at most one per day, so an incremental merge gives the
    same result as a full rebuild. A version inherits the surrogate key of the first stored version that starts within
    it, even if a late-arriving load moves its start date. New versions get a null surrogate key.
    """
    load_date_col = order[0]
    tracked_cols = [name for name in rows.columns if name not in (*key, *order)]
    content = struct(*tracked_cols).alias("content")
    load = struct(*order).alias("load")
    snapshots_df = rows.select(
        *key, content, load, lit(None).cast("bigint").alias(surrogate_key)
    )
    if stored is not None:
        stored_loads_df = stored.select("*", explode("loads").alias("load"))
        existing_surrogate_key = when(
            col("load")[load_date_col] == col("valid_from"), col(surrogate_key)
        )
        snapshots_df = snapshots_df.union(
            stored_loads_df.select(*key, content, "load", existing_surrogate_key)
        )
    latest_snapshot = F.max(struct("load", "content")).alias("last")
    daily_df = snapshots_df.groupBy(*key, col("load")[load_date_col].alias("day")).agg(
        latest_snapshot, F.max(surrogate_key).alias("kept_key")
    )

    window = Window.partitionBy(*key).orderBy("day")
    is_changed = ~col("last.content").eqNullSafe(lag("last.content").over(window))
    daily_df = daily_df.withColumn("start", when(is_changed, col("day")))
    versions_df = (
        daily_df.withColumn("valid_from", F.max("start").over(window))
        .groupBy(*key, "valid_from")
        .agg(
            first("last.content").alias("content"),
            min_by("kept_key", when(col("kept_key").isNotNull(), col("day"))).alias(
                surrogate_key
            ),
            sort_array(collect_list("last.load")).alias("loads"),
        )
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*key).orderBy("valid_from")
    )
    validity_cols = coalesce(next_valid_from, date_literal(OPEN_END_DATE)).alias(
        "valid_to"
    ), next_valid_from.isNull().alias("is_current")
    return versions_df.select(
        *key, "content.*", "valid_from", *validity_cols, "loads", surrogate_key
    )


def assign_surrogate_keys(
    rows: DataFrame,
    stored: DataFrame | None,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Fill null values of `surrogate_key` with sequential IDs, continuing from the highest stored one."""
    if stored is None:
        return add_row_numbers(rows.drop(surrogate_key), natural_key, surrogate_key)
    max_stored_key = stored.agg(F.max(surrogate_key)).first()[0] or 0
    rows = materialise(rows)
    new_rows_df = add_row_numbers(
        rows.filter(col(surrogate_key).isNull()).drop(surrogate_key),
        natural_key,
        surrogate_key,
        start=max_stored_key + 1,
    )
    return rows.filter(col(surrogate_key).isNotNull()).unionByName(new_rows_df)
