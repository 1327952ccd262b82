"""Synthetic text generators and edge-case DataFrame helpers for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnhouse.sources.literals import create_literal_df

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "hash",
    "count",
    "chunks",
    "seed",
    "cell",
    "node",
    "first",
    "a.b",
    "odd `name`",
)


def words(count: int, seed: object) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(repr(seed))
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "bé"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    """Generate a single line of random words."""
    return " ".join(words(word_count, seed))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with the column name as its literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that `rows` is non-empty and the columns from `add_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
