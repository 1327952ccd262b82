"""Surrogate keys and record hashes for change detection."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, md5

from tarnhouse.functions.parsing import as_column, null_to_empty


def surrogate_key(first_col: Column | str, *other_cols: Column | str) -> Column:
    """Return the hex MD5 of the columns joined by '|', or null if any is null, so a missing id never yields a key."""
    parts = [as_column(first_col).cast("string")]
    for column in other_cols:
        parts += [lit("|"), as_column(column).cast("string")]
    return md5(concat(*parts))


def record_hash(*values: Column | str) -> Column:
    """Return the hex MD5 of the values joined by '|', treating nulls as ''. Used to detect changes between loads."""
    return md5(
        concat_ws(
            "|", *[null_to_empty(as_column(value).cast("string")) for value in values]
        )
    )
