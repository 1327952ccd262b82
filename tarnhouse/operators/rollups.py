"""Roll up measures by their declared aggregation or along a hierarchy."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    bool_or,
    cos,
    count,
    count_if,
    grouping,
    hypot,
    lit,
    mode,
    radians,
    sin,
    when,
)

from tarnhouse.functions.parsing import or_zero
from tarnhouse.operators.combining import union_all

AGGREGATIONS: dict[str, Callable[[str], Column]] = {
    "avg": avg,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "count_true": count_if,
    "mode": lambda measure: mode(measure, deterministic=True),
}

# Below this length, the unit vectors have cancelled out and the resulting direction is only floating-point noise.
_MIN_RESULTANT_LENGTH = 1e-6


def roll_up(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, str],
    count_col: str,
) -> DataFrame:
    """Group rows and aggregate each column in `measures`, keeping its name. Tied modes resolve to the lowest value."""
    aggregates = [
        AGGREGATIONS[agg_name](measure).alias(measure)
        for measure, agg_name in measures.items()
    ]
    return df.groupBy(*group_cols).agg(count("*").alias(count_col), *aggregates)


def roll_up_hierarchy(
    df: DataFrame, levels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures for every prefix of `levels`. `depth` is the prefix length, with 0 for the grand total."""
    depth = sum(1 - grouping(level) for level in levels).cast("int")
    # Spark returns no grand total for empty input, so add a placeholder row that does not affect the other results.
    padded_df = union_all(
        [df.withColumn("_is_real", lit(True)), df.sparkSession.range(1).select()]
    )
    rollup_df = padded_df.rollup(*levels).agg(
        depth.alias("depth"),
        bool_or("_is_real").alias("_is_real"),
        *[or_zero(F.sum(measure)).alias(measure) for measure in measures],
    )
    return rollup_df.filter("_is_real OR depth = 0").select("depth", *levels, *measures)


def circular_mean(degrees: Column | str, digits: int = 1) -> Column:
    """Return the circular mean of a group's angles in [0, 360), or null if they cancel out. 350 and 10 average to 0."""
    sin_sum = F.sum(sin(radians(degrees)))
    cos_sum = F.sum(cos(radians(degrees)))
    direction = F.round((F.degrees(atan2(sin_sum, cos_sum)) + 360) % 360, digits) % 360
    return when(hypot(sin_sum, cos_sum) >= _MIN_RESULTANT_LENGTH, direction)
