"""Exact and substring matching of names without a cross join.

A substring that covers most of a longer name must start near the beginning of that name. Each name is indexed by an
*anchor*: a hash of its first 2^k characters, for the largest k that fits. The longer name is exploded into windows of
that width, one per possible start position. An anchor match only determines which substring lengths to extract at that
position; the actual match is an equi-join of those substrings with full names. This finds every match without
generating pairs of names that merely share an anchor.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    substring,
    xxhash64,
)

from tarnhouse.functions.ratios import ratio
from tarnhouse.operators.combining import skew_aware_join, union_all
from tarnhouse.operators.ranking import first_per_key
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.scratch import materialise


def find_substring_pairs(
    short_names_df: DataFrame, long_names_df: DataFrame, min_length_ratio: Fraction
) -> DataFrame:
    """Return a (`short`, `long`) row for each occurrence of a name within a longer name.

    The ratio of their lengths must exceed `min_length_ratio`. Both inputs must have a `name` column of distinct,
    non-empty values.
    """
    anchors_df = short_names_df.select(
        xxhash64(
            substring("name", 1, _power_of_two(_floor_log2(F.length("name"))))
        ).alias("anchor"),
        F.length("name").alias("length"),
    ).distinct()

    name_length = F.length("name")
    min_length = (
        floor(name_length * min_length_ratio.numerator / min_length_ratio.denominator)
        + 1
    ).cast("int")
    max_start = col("size") - greatest("width", "shortest") + 1
    windows_df = (
        long_names_df.select(
            col("name").alias("long"),
            name_length.alias("size"),
            min_length.alias("shortest"),
        )
        .filter(col("shortest") < col("size"))
        .withColumn(
            "scale",
            explode(
                sequence(_floor_log2(col("shortest")), _floor_log2(col("size") - 1))
            ),
        )
        .withColumn("width", _power_of_two(col("scale")))
        .withColumn("start", explode(sequence(lit(1), max_start)))
        .withColumn("anchor", xxhash64(substring("long", "start", "width")))
    )

    max_length = least(col("size") - 1, col("size") - col("start") + 1)
    substrings_df = (
        skew_aware_join(windows_df, anchors_df, "anchor", "inner")
        .filter(col("length").between(col("shortest"), max_length))
        .select(substring("long", "start", "length").alias("short"), "long")
    )
    return substrings_df.join(
        short_names_df.select(col("name").alias("short")), "short", "left_semi"
    )


def match_closest_names(
    df: DataFrame,
    candidates_df: DataFrame,
    tiebreak_col: str,
    min_length_ratio: Fraction,
) -> DataFrame:
    """Join each row to its best candidate by `name`: an exact match, else the closest-length substring or superstring.

    Adds `matched_name`, the candidate's other columns, `is_exact` and `score` (shorter length / longer length, rounded
    to 3 decimals). Only scores above `min_length_ratio` qualify, ties go to the lowest `tiebreak_col`, and unmatched
    rows are dropped. Names must be non-empty, and candidate names must be distinct.
    """
    df, candidates_df = run_in_parallel(
        df.sparkSession, materialise, [df, candidates_df]
    )
    names_df = df.select("name").distinct()
    pairs_df = union_all(
        [
            names_df.select("name", col("name").alias("matched_name")),
            find_substring_pairs(names_df, candidates_df, min_length_ratio).toDF(
                "name", "matched_name"
            ),
            find_substring_pairs(candidates_df, names_df, min_length_ratio).toDF(
                "matched_name", "name"
            ),
        ]
    )
    matches_df = pairs_df.join(
        candidates_df.withColumnRenamed("name", "matched_name"), "matched_name"
    )

    lengths = F.length("name"), F.length("matched_name")
    shorter = least(*lengths)
    longer = greatest(*lengths)
    best_matches_df = first_per_key(
        matches_df, ["name"], [desc(shorter / longer), asc(tiebreak_col)]
    )
    return df.join(best_matches_df, "name").withColumns(
        {"is_exact": shorter == longer, "score": ratio(shorter, longer, 3)}
    )


def _floor_log2(length: Column) -> Column:
    """Return the largest k such that 2^k <= `length`."""
    return F.length(F.bin(length)) - 1


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)
