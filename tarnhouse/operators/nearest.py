"""Exact geospatial nearest-neighbour join between two large tables.

Candidates are sorted along a Z-order curve and packed into a bounding-box tree with a fan-out of 16. The tree is
balanced by row count, so dense areas cost no more than sparse ones. Each query position traverses the tree level by
level through equi-joins, pruning every box that is farther away than a known candidate. There is no search radius, so
the result is exact even for positions far from every candidate.

Positions are repartitioned before the traversal, so the rows produced by joining them to broadcast boxes are never
shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    sqrt,
    struct,
)

from tarnhouse.functions.geo import (
    haversine_km,
    is_valid_position,
    unit_vector,
    z_order,
)
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.operators.numbering import add_row_numbers
from tarnhouse.operators.ranking import earliest_per_key, first_per_key
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.scratch import materialise

POSITION_COLUMNS = ["latitude", "longitude"]

# Each box has 11 numeric columns, so a tree level with this many boxes is about 10 MB.
MAX_BROADCAST_BOXES = 100_000

_LEVEL_BITS = 4
_FAN_OUT = 1 << _LEVEL_BITS
_AXES = ("x", "y", "z")
# Spark normalises doubles in window keys, so a window can reuse a partitioning by the coordinates' hash but not by the
# coordinates themselves.
_POSITION_KEY = ["position_hash", *POSITION_COLUMNS]
# About 6 micrometres on the ground. Prevents rounding errors from pruning a box that holds an equidistant candidate.
_DISTANCE_TOLERANCE = 1e-12


def nearest_join(
    df: DataFrame,
    candidates_df: DataFrame,
    tiebreak_col: str,
    broadcast_boxes: int = MAX_BROADCAST_BOXES,
) -> DataFrame:
    """Join each row to its nearest candidate, adding `distance_km` and the candidate's non-coordinate columns.

    Both inputs must have `latitude` and `longitude`; rows with invalid coordinates are dropped. Ties go to the
    candidate with the lowest `tiebreak_col`. If there are no candidates, the added columns are null.
    """
    attribute_cols = [
        name
        for name in candidates_df.columns
        if name not in (*POSITION_COLUMNS, tiebreak_col)
    ]
    is_valid = is_valid_position(*POSITION_COLUMNS)
    steps = [
        lambda: materialise(df.filter(is_valid)),
        lambda: _index_by_z_order(candidates_df.filter(is_valid), tiebreak_col),
    ]
    valid_df, points_df = run_in_parallel(df.sparkSession, lambda step: step(), steps)

    leaves_df = _find_candidate_leaves(
        valid_df.select(*POSITION_COLUMNS).distinct(), points_df, broadcast_boxes
    )
    leaf_points_df = points_df.select(
        shiftright("slot", _LEVEL_BITS).alias("parent"),
        *[col(axis).alias(f"member_{axis}") for axis in _AXES],
        struct(*POSITION_COLUMNS, tiebreak_col, *attribute_cols).alias("candidate"),
    )
    distance = haversine_km(
        *POSITION_COLUMNS, "candidate.latitude", "candidate.longitude"
    ).alias("distance_km")
    neighbour = struct(
        distance,
        *[
            col("candidate")[name].alias(name)
            for name in (tiebreak_col, *attribute_cols)
        ],
    )
    within_bound_df = leaves_df.join(leaf_points_df, "parent").filter(
        _distance_to_member() <= col("reach")
    )
    neighbours_df = within_bound_df.select(*_POSITION_KEY, neighbour.alias("nearest"))
    nearest_df = first_per_key(neighbours_df, _POSITION_KEY, [asc("nearest")]).drop(
        "position_hash"
    )
    return skew_aware_join(valid_df, nearest_df, POSITION_COLUMNS).select(
        *df.columns, "nearest.*"
    )


def _index_by_z_order(candidates_df: DataFrame, tiebreak_col: str) -> DataFrame:
    """Deduplicate candidates by position, then add the unit vector and the zero-based Z-order index `slot`."""
    deduplicated_df = earliest_per_key(
        candidates_df, POSITION_COLUMNS, [tiebreak_col]
    ).withColumns(unit_vector(*POSITION_COLUMNS))
    return add_row_numbers(
        deduplicated_df.withColumn("curve", z_order(*POSITION_COLUMNS)),
        ["curve", *POSITION_COLUMNS],
        "slot",
        start=0,
    )


def _find_candidate_leaves(
    positions_df: DataFrame, points_df: DataFrame, broadcast_boxes: int
) -> DataFrame:
    """Return the leaf boxes (`parent`) that may hold each position's nearest point, with a distance bound (`reach`)."""
    num_points = points_df.count()
    top_level = max(1, ((num_points - 1).bit_length() - 1) // _LEVEL_BITS)
    top_box_ids = explode(sequence(lit(0), lit(_FAN_OUT - 1)))
    # Set the partition count explicitly, or AQE would coalesce by size without accounting for the upcoming fan-out.
    num_partitions = int(
        positions_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = positions_df.withColumn(
        "position_hash", F.hash(*POSITION_COLUMNS)
    ).repartition(num_partitions, "position_hash")
    frontier_df = partitioned_df.withColumns(
        unit_vector(*POSITION_COLUMNS) | {"reach": lit(float("inf"))}
    )
    frontier_df = frontier_df.withColumn("box", top_box_ids)

    may_contain_nearest = col("least") <= col("reach")
    box_cols = [
        col(axis).alias(f"{prefix}_{axis}")
        for axis in _AXES
        for prefix in ("low", "high", "member")
    ]
    level_dfs = [
        points_df.select(
            col("slot").alias("box"),
            shiftright("slot", _LEVEL_BITS).alias("parent"),
            *box_cols,
        )
    ]
    for _ in range(top_level):
        level_dfs.append(_build_parent_boxes(level_dfs[-1]))
    for level in range(top_level, 0, -1):
        boxes_df = level_dfs[level]
        if num_points >> (level * _LEVEL_BITS) < broadcast_boxes:
            boxes_df = broadcast(boxes_df)
        frontier_df = (
            frontier_df.join(boxes_df, "box" if level == top_level else "parent")
            .withColumns({"least": _distance_to_box(), "known": _distance_to_member()})
            .filter(may_contain_nearest)
            .withColumn(
                "reach",
                least(
                    "reach",
                    F.min("known").over(Window.partitionBy(*_POSITION_KEY))
                    + _DISTANCE_TOLERANCE,
                ),
            )
            .filter(may_contain_nearest)
            .select(*_POSITION_KEY, "reach", col("box").alias("parent"))
            # Recompute the unit vector for the few remaining boxes to avoid carrying it through the window's sort.
            .withColumns(unit_vector(*POSITION_COLUMNS))
        )
    return frontier_df


def _build_parent_boxes(boxes_df: DataFrame) -> DataFrame:
    """Build the next tree level: each parent's bounds and a representative point from the middle of its curve range."""
    offset_from_middle = (col("box") + _FAN_OUT // 2) % _FAN_OUT
    aggregates = []
    for axis in _AXES:
        low = f"low_{axis}"
        high = f"high_{axis}"
        member = f"member_{axis}"
        aggregates += [
            F.min(low).alias(low),
            F.max(high).alias(high),
            min_by(member, offset_from_middle).alias(member),
        ]
    parents_df = (
        boxes_df.groupBy("parent").agg(*aggregates).withColumnRenamed("parent", "box")
    )
    return parents_df.withColumn("parent", shiftright("box", _LEVEL_BITS))


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x**2 + y**2 + z**2)


def _distance_to_member() -> Column:
    return _euclidean_norm(*[col(axis) - col(f"member_{axis}") for axis in _AXES])


def _distance_to_box() -> Column:
    return _euclidean_norm(
        *[
            col(axis) - greatest(f"low_{axis}", least(axis, f"high_{axis}"))
            for axis in _AXES
        ]
    )
