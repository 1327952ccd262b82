from datetime import date

from tarnhouse.operators.gaps import find_date_gaps
from tarnhouse.operators.rollups import circular_mean, roll_up, roll_up_hierarchy
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import values

LEAF_SCHEMA = "county string, ward string, people int"


def test_same_name_under_different_parents_is_aggregated_separately(spark):
    leaves_df = create_literal_df(
        spark, [("A", "Park", 1), ("B", "Park", 2), ("B", None, None)], LEAF_SCHEMA
    )
    assert values(
        roll_up_hierarchy(leaves_df, ["county", "ward"], ["people"]),
        "depth",
        "county",
        "ward",
        "people",
    ) == [
        (0, None, None, 3),
        (1, "A", None, 1),
        (1, "B", None, 2),
        (2, "A", "Park", 1),
        (2, "B", None, 0),
        (2, "B", "Park", 2),
    ]


def test_empty_hierarchy_returns_grand_total_row(spark):
    total_df = roll_up_hierarchy(
        create_literal_df(spark, [], LEAF_SCHEMA), ["county", "ward"], ["people"]
    )
    assert total_df.collect() == [(0, None, None, 0)]


def test_mode_tie_break_prefers_smallest_value(spark):
    hourly_df = create_literal_df(
        spark,
        [("a", code) for code in (61, 3, 61, 3, None, None, None)],
        "station string, code int",
    )
    assert roll_up(hourly_df, ["station"], {"code": "mode"}, "hours").collect() == [
        ("a", 7, 3)
    ]


def test_circular_mean_wraps_at_north_and_is_null_for_opposite_directions(spark):
    groups = {
        "north": [350.0, 10.0],
        "almost": [359.97],
        "opposed": [90.0, 270.0],
        "west": [260.0, 280.0, None],
    }
    df = create_literal_df(
        spark,
        [(name, d) for name, degrees in groups.items() for d in degrees],
        "g string, d double",
    )
    means = dict(df.groupBy("g").agg(circular_mean("d")).collect())
    assert means == {"north": 0.0, "almost": 0.0, "opposed": None, "west": 270.0}


def test_date_gaps_ignore_duplicate_and_null_dates(spark):
    days = [("a", day and date(2026, 6, day)) for day in (1, 2, 2, 6, 8, None)] + [
        ("b", date(2026, 6, 4))
    ]
    gaps_df = find_date_gaps(
        create_literal_df(spark, days, "series string, day date"), ["series"], "day"
    )
    assert values(gaps_df, *gaps_df.columns) == [
        ("a", date(2026, 6, 3), date(2026, 6, 5), 3, 4),
        ("a", date(2026, 6, 7), date(2026, 6, 7), 1, 4),
    ]
