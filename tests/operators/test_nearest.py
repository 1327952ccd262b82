import math
import random
import re

import pytest

from tarnhouse.operators.nearest import MAX_BROADCAST_BOXES, nearest_join
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, values

PLACE_SCHEMA = "place int, latitude double, longitude double"
CANDIDATE_SCHEMA = "name string, priority int, latitude double, longitude double"
INVALID_COORDINATES = [
    (0.0, 1.0),
    (1.0, 0.0),
    (None, 1.0),
    (91.0, 1.0),
    (1.0, -181.0),
    (math.nan, 1.0),
]


def haversine_km(point_a, point_b):
    lat_term = math.sin(math.radians(point_b[0] - point_a[0]) / 2) ** 2
    lon_term = math.sin(math.radians(point_b[1] - point_a[1]) / 2) ** 2
    cos_lat_product = math.cos(math.radians(point_a[0])) * math.cos(
        math.radians(point_b[0])
    )
    return 2 * 6371 * math.asin(math.sqrt(lat_term + cos_lat_product * lon_term))


def make_random_points(rng, count, latitude, longitude, spread):
    return [
        (
            latitude + rng.uniform(-spread, spread) / 2,
            longitude + rng.uniform(-spread, spread),
        )
        for _ in range(count)
    ]


def join(spark, places, candidates, **options):
    return nearest_join(
        create_literal_df(
            spark, [(i, *point) for i, point in enumerate(places)], PLACE_SCHEMA
        ),
        create_literal_df(
            spark,
            [(f"c{i}", i, *point) for i, point in enumerate(candidates)],
            CANDIDATE_SCHEMA,
        ),
        "priority",
        **options,
    )


def brute_force_nearest(places, candidates):
    for place_id, place in enumerate(places):
        distance_km, nearest_index = min(
            (haversine_km(place, point), i) for i, point in enumerate(candidates)
        )
        yield place_id, f"c{nearest_index}", distance_km


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("broadcast_boxes", [0, MAX_BROADCAST_BOXES])
def test_matches_brute_force_for_dense_sparse_polar_and_antimeridian_points(
    spark, broadcast_boxes
):
    rng = random.Random(7)
    candidates = [
        *make_random_points(rng, 3000, 53.48, -2.24, 0.0005),
        *make_random_points(rng, 1300, 54, -2.5, 3),
        *make_random_points(rng, 20, -17, 179.9, 0.09),
        *make_random_points(rng, 20, 89.9, 100, 0.1),
        *[(53.5, -2.3)] * 2000,
    ]
    rng.shuffle(candidates)
    places = [
        *make_random_points(rng, 60, 53.48, -2.24, 0.001),
        *make_random_points(rng, 60, 54, -2.5, 4),
        *make_random_points(rng, 60, 0, 0, 180),
        *[
            (-17.0, -179.99),
            (89.95, -80.0),
            (-53.48, 177.76),
            (53.5, -2.3),
            (53.5, -2.3),
            (90.0, 180.0),
        ],
    ]
    joined_df = join(
        spark,
        places + INVALID_COORDINATES,
        candidates + INVALID_COORDINATES,
        broadcast_boxes=broadcast_boxes,
    )
    assert_same_rows(
        values(joined_df, "place", "name", "distance_km"),
        list(brute_force_nearest(places, candidates)),
    )


@pytest.mark.parametrize("count", [1, 16, 256, 257])
def test_all_candidates_are_reachable_at_tree_level_boundaries(spark, count):
    candidates = make_random_points(random.Random(count), count, 50, 10, 5)
    assert values(join(spark, candidates, candidates), "place", "name") == [
        (n, f"c{n}") for n in range(count)
    ]


def test_equal_distances_resolve_to_lowest_tie_break_value(spark):
    joined_df = join(
        spark,
        [(50.0, 10.0), (20.0, 10.0)],
        [(50.0, 11.0), (50.0, 9.0), (20.0, 9.0), (20.0, 11.0)],
    )
    assert values(joined_df, "place", "name") == [(0, "c0"), (1, "c2")]


def test_preserves_places_when_no_candidate_is_valid(spark):
    assert values(
        join(spark, [(50.0, 10.0)], INVALID_COORDINATES), "place", "name", "distance_km"
    ) == [(0, None, None)]


def test_plan_has_no_cross_join(spark, capsys):
    join(spark, [(50.0, 10.0)], [(51.0, 11.0)]).explain()
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_no_shuffle_after_joining_points_to_bounding_boxes(spark, capsys):
    join(
        spark, [(50.0, 10.0)], make_random_points(random.Random(3), 300, 50, 10, 5)
    ).explain()
    plan = capsys.readouterr().out
    traversal_plan = plan[plan.index("Window [") : plan.index("Generate explode")]
    assert traversal_plan.count("min(known") == 2
    assert not re.search(r"\bExchange", traversal_plan)


def test_preserves_duplicate_places_and_sorts_null_tie_break_first(spark):
    places_df = create_literal_df(
        spark,
        [(1, 50.0, 10.0), (1, 50.0, 10.0), (None, 50.0, 10.0), (2, None, None)],
        PLACE_SCHEMA,
    )
    candidates_df = create_literal_df(
        spark,
        [("east", 0, 50.0, 11.0), ("west", None, 50.0, 9.0)] * 2,
        CANDIDATE_SCHEMA,
    )
    joined_df = nearest_join(places_df, candidates_df, "priority")
    assert values(joined_df, "place", "name") == [
        (None, "west"),
        (1, "west"),
        (1, "west"),
    ]
    assert nearest_join(places_df.limit(0), candidates_df, "priority").collect() == []
