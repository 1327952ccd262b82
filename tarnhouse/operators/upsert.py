"""Upsert into a stored table, rewriting only the partitions that change."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from tarnhouse.operators.combining import union_all
from tarnhouse.operators.ranking import latest
from tarnhouse.sources.scratch import materialise_with_dates
from tarnhouse.sources.tables import Snapshot, Table


def upsert(
    table: Table,
    updates_df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    ever_true: Sequence[str] = (),
    keys_move: bool = False,
    **metadata,
) -> Snapshot:
    """Merge updates into the table, keeping the row with the highest `version_cols` per key. Ties keep the stored row.

    This makes upserts idempotent and order-independent. Updates must not have null keys. Each flag in `ever_true` is
    true if it was true in any row for the key. Only the partitions present in the updates are read. Set `keys_move` if
    keys can move between partitions; the key columns of all other partitions are then scanned too.
    """
    key, partition_col = list(key), table.partition_by
    updates_df = _merge_rows_by_key(updates_df, key, version_cols, ever_true)
    if not table.exists():
        return table.replace(updates_df, **metadata)

    updates_df, dates = materialise_with_dates(updates_df, partition_col)
    if keys_move:
        dates = [
            row[0]
            for row in table.read()
            .join(updates_df, key, "left_semi")
            .select(partition_col)
            .distinct()
            .collect()
        ]
    # Filter the table to the updated keys first, which avoids shuffling it when the updates are small.
    existing_df = table.read_dates(dates).join(updates_df, key, "left_semi")
    combined_df = union_all(
        [updates_df, existing_df.withColumn("_is_stored", lit(True))]
    )
    latest_df = _merge_rows_by_key(
        combined_df, key, [*version_cols, "_is_stored"], ever_true
    )

    row_state = struct(*version_cols, *ever_true)
    stored_state_df = existing_df.select(
        *key, row_state.alias("_standing"), col(partition_col).alias("_stored_in")
    )
    changed_df = latest_df.join(stored_state_df, key, "left").filter(
        ~row_state.eqNullSafe(col("_standing"))
    )
    changed_df, changed_dates = materialise_with_dates(
        changed_df, partition_col, "_stored_in"
    )

    unchanged_df = (
        table.read_dates(changed_dates)
        .join(changed_df, key, "left_anti")
        .select(updates_df.columns)
    )
    # Unchanged rows come from files that are already clustered by partition, so only the changed rows are shuffled.
    merged_df = unchanged_df.unionByName(
        changed_df.select(updates_df.columns).hint("rebalance", partition_col)
    )
    return replace(table, clustered=True).replace_partitions(
        merged_df, changed_dates, **metadata
    )


def _merge_rows_by_key(
    df: DataFrame, key: list[str], version_cols: Sequence[str], ever_true: Sequence[str]
) -> DataFrame:
    if not ever_true:
        return latest(df, key, version_cols)
    values = struct(*[name for name in df.columns if name not in (*key, *ever_true)])
    flags = [bool_or(name).alias(name) for name in ever_true]
    merged_df = df.groupBy(*key).agg(
        max_by(values, struct(*version_cols)).alias("_newest"), *flags
    )
    return merged_df.select(*key, "_newest.*", *ever_true)
