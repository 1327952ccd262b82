import random
from fractions import Fraction

import pytest

from tarnhouse.operators.containment import match_closest_names, find_substring_pairs
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import values


def make_names_df(spark, names):
    return create_literal_df(spark, [(name,) for name in names], "name string")


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("min_share", [Fraction(3, 5), Fraction(1, 10)])
def test_substring_pairs_match_brute_force(spark, min_share):
    rng = random.Random(3)
    text = "".join(rng.choices("AB É😀", k=90))
    substrings = sorted(
        {
            text[start : start + rng.randint(1, 70)]
            for start in rng.choices(range(40), k=500)
        }
    )
    rng.shuffle(substrings)
    short_names = substrings[:300]
    long_names = substrings[150:]

    expected = {
        (short, long)
        for short in short_names
        for long in long_names
        if short != long
        and short in long
        and Fraction(len(short), len(long)) > min_share
    }
    pairs_df = find_substring_pairs(
        make_names_df(spark, short_names), make_names_df(spark, long_names), min_share
    )
    assert len(expected) > 1000
    assert set(values(pairs_df, "short", "long")) == expected


def test_best_match_prefers_exact_then_closest_length_then_first_candidate(spark):
    companies = [
        "ACME AIR LTD",
        "ACME AIR",
        "XSKYWAYS",
        "SKYWAYSX",
        "SKYWAYS LTD",
        "BLUE JET",
        "ABCDE",
    ]
    candidates_df = create_literal_df(
        spark, enumerate(companies), "line int, name string"
    )
    owners_df = make_names_df(
        spark, ["ACME AIR", "ACME AIR", "SKYWAYS", "BLUE JET PLC", "ABC", "NOBODY"]
    )

    matches_df = match_closest_names(owners_df, candidates_df, "line", Fraction(3, 5))
    assert values(matches_df, "name", "matched_name", "is_exact", "score") == [
        ("ACME AIR", "ACME AIR", True, 1.0),
        ("ACME AIR", "ACME AIR", True, 1.0),
        ("BLUE JET PLC", "BLUE JET", False, 0.667),
        ("SKYWAYS", "XSKYWAYS", False, 0.875),
    ]
