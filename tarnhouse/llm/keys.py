"""Hash-based helpers for document keys, deterministic sampling, and salting skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, struct, xxhash64

from tarnhouse.operators.combining import skew_aware_join


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key from a document's `id` and text `digest`. It is never null, matches null ids and sorts by id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))


def pack_rows_with_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return (`document`, `row`), nesting each row in a struct to avoid name collisions with an operator's columns."""
    return documents.select(
        document_key(id_column, text_column).alias("document"), struct("*").alias("row")
    )


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct and add the `results` columns, replacing any existing columns with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in results.items()}
        ).values()
    )


def sample_by_hash(df: DataFrame, column: str, count: int) -> DataFrame:
    """Sample up to `count` distinct rows with the lowest hashes of `column`, independent of input partitioning.

    Prefiltering on the hash shuffles about 2 * `count` rows in total, rather than the lowest `count` from every task.
    """
    row_hash = xxhash64(column)
    fraction = 2 * count / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(count)
    )


def salt_keys(df: DataFrame, key: str, salt_by: str, bucket_size: int) -> DataFrame:
    """Hash `salt_by` to split each key into `parts` buckets of about `bucket_size` rows, indexed from 0 by `part`."""
    counts = df.groupBy(key).agg(ceil(F.count("*") / bucket_size).alias("parts"))
    salted = skew_aware_join(df, counts, key, "inner").withColumn(
        "part", pmod(xxhash64(salt_by), col("parts"))
    )
    # Without this, grouping by key and part would reuse the join's partitioning, leaving a key's buckets in one task.
    return salted.repartition(key, "part")
