"""Record versioning for history tables, which retain every load of every record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, xxhash64

from tarnhouse.functions.keys import record_hash
from tarnhouse.functions.parsing import parse_time
from tarnhouse.operators.numbering import rank_in_groups
from tarnhouse.operators.ranking import latest
from tarnhouse.sources.raw import HistoryTable


def get_record_key_columns(table: HistoryTable) -> list[str]:
    """Return the columns of a record's composite key. IDs are only unique within a brand."""
    return [table.id, "brand"]


def get_load_order_columns(table: HistoryTable) -> list[str]:
    """Return the columns that order a record's loads. Content columns break ties, making the order deterministic."""
    return [
        "ingest_date",
        "ingest_ts",
        *table.content[1:],
        "source_system",
        "ingest_time",
    ]


def with_load_time(history_df: DataFrame) -> DataFrame:
    """Add the load timestamp `ingest_ts`, which is null if `ingest_time` cannot be parsed."""
    return history_df.withColumn("ingest_ts", parse_time("ingest_time"))


def get_latest_versions(history_df: DataFrame, table: HistoryTable) -> DataFrame:
    """Return the latest version of each record. Much cheaper than numbering all versions and keeping the first."""
    key = get_record_key_columns(table)
    # IDs often share a prefix. Sorting by the key's hash first lets the 8-byte sort prefix resolve most comparisons.
    return latest(
        with_load_time(history_df),
        [xxhash64(*key), *key],
        get_load_order_columns(table),
    )


def add_version_columns(
    history_df: DataFrame, table: HistoryTable, hot_group_threshold: int | None = None
) -> DataFrame:
    """Add `row_version` (1 for the latest), `is_latest`, `version_count` and `record_hash` to every row."""
    latest_first = [desc_nulls_last(name) for name in get_load_order_columns(table)]
    ranked_df = rank_in_groups(
        with_load_time(history_df),
        get_record_key_columns(table),
        latest_first,
        "row_version",
        "version_count",
        hot_group_threshold,
    )
    return ranked_df.withColumns(
        {
            "is_latest": col("row_version") == 1,
            "record_hash": record_hash(*table.content),
        }
    )
