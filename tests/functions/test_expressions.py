import hashlib
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tarnhouse.functions import dates, geo, json_text, keys, parsing, ratios, rules
from tarnhouse.sources.literals import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column expression maps each input in `cases` to its expected value."""

    def assert_cases(expression, cases: dict, input_type: str = "string"):
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        assert dict(input_df.select("value", expression("value")).collect()) == cases

    return assert_cases


def test_parse_time_drops_offset_and_returns_null_for_invalid_input(check):
    invalid_inputs = [
        "2026-02-30",
        "2026-03-08T25:00",
        "2026-3-8",
        "2026-03",
        "08/03/2026",
        " 2026-03-08",
        "2026-03-08\n",
        "",
    ]
    check(
        parsing.parse_time,
        {
            "2026-03-08": datetime(2026, 3, 8),
            "2026-03-08Z": datetime(2026, 3, 8),
            "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
            "2026-03-08T02:30:05.25+05:30": datetime(2026, 3, 8, 2, 30, 5, 250_000),
            "2026-03-08T02:30:05.1234567": None,
            **dict.fromkeys([*invalid_inputs, "0000-01-01", None]),
        },
    )


def test_parse_day_first_date_is_strict(check):
    invalid_inputs = [
        "31/02/2020",
        "1/2/2020",
        "2020-02-01",
        "01/02/20200",
        "01/01/0000",
        "",
        None,
    ]
    check(
        parsing.parse_day_first_date,
        {"29/02/2020": date(2020, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_number_parsing_returns_null_for_malformed_or_overflowing_input(check):
    invalid_cases = dict.fromkeys(
        ["+1", " 1", "1e3", ".5", "1.", "NaN", "١", "", "99999999999", None]
    )
    check(parsing.parse_whole_number, {"-07": -7, "1.0": None, **invalid_cases})
    check(
        lambda text: parsing.parse_number(text, "decimal(12,2)"),
        {"-1.005": Decimal("-1.01"), **invalid_cases},
    )
    check(parsing.parse_whole_number_or_zero, {"": 0, None: 0, "3": 3, "n/a": None})


def test_parse_flag_is_case_insensitive_but_does_not_trim(check):
    check(
        parsing.parse_flag,
        {"YES": True, "t": True, "0": False, "False": False, " yes": None, None: None},
    )


def test_trimmed_strips_tabs_and_line_breaks(check):
    check(parsing.trimmed, {" \ta b\r\n": "a b", None: None})


def test_from_epoch_seconds_returns_null_when_out_of_range(check):
    cases = {
        1_772_937_000: datetime(2026, 3, 8, 2, 30),
        0: None,
        -5: None,
        2**62: None,
        None: None,
    }
    check(parsing.from_epoch_seconds, cases, "bigint")


def test_null_propagates_to_surrogate_key_but_not_record_hash(check):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    check(
        lambda column: keys.surrogate_key(column, column), {"é": md5("é|é"), None: None}
    )
    check(
        lambda column: keys.record_hash(column, column),
        {"é": md5("é|é"), None: md5("|")},
    )


@pytest.mark.parametrize(("digits", "per"), [(1, 100), (2, 1), (2, 1000), (4, 100)])
def test_ratio_matches_exact_fraction_rounded_half_away_from_zero(spark, digits, per):
    rng = random.Random(digits)
    pairs = [
        (Decimal(rng.randint(-(10**5), 10**5)) / 100, rng.randint(-80, 80) * 25)
        for _ in range(2000)
    ]
    just_below_midpoint = (Decimal(5 * 10**15) - Decimal("0.01"), 10**18)
    df = create_literal_df(
        spark,
        [*pairs, just_below_midpoint, (None, 1), (Decimal(1), None)],
        "a decimal(22,2), b bigint",
    )

    for numerator, denominator, result in df.select(
        "a", "b", ratios.ratio("a", "b", digits, per)
    ).collect():
        if numerator is None or not denominator:
            assert result is None
        else:
            exact = Fraction(numerator) * per * 10**digits / denominator
            assert (
                result
                == math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact)
                / 10**digits
            )


def test_calendar_labels_at_period_boundaries(check):
    check(
        dates.iso_week_label,
        {date(2024, 12, 30): "2025-01", date(2027, 1, 3): "2026-53"},
        "date",
    )
    check(
        dates.fiscal_year_label,
        {date(2026, 3, 31): "FY2025-26", date(2099, 4, 1): "FY2099-00", None: None},
        "date",
    )
    check(
        dates.season,
        {date(2026, 2, 28): "Winter", date(2026, 3, 1): "Spring", None: None},
        "date",
    )
    check(dates.day_of_week, {date(2026, 7, 5): 0, date(2026, 7, 4): 6}, "date")


def test_glob_wildcard_does_not_match_path_separator(check):
    cases = {
        "a/x.md": True,
        "a/.md": True,
        "a/b/x.md": False,
        "a/x.MD": False,
        "a/xymd": False,
        "a/x.md\n": False,
    }
    check(lambda path: rules.matches_any_glob(path, ["a/*.md"]), cases)


def test_haversine_handles_antimeridian_and_antipodes(spark):
    rows = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (None, 1.0, 1.0, 1.0),
    ]
    positions_df = create_literal_df(
        spark, rows, "a double, b double, c double, d double"
    )
    distances = [
        row[0] for row in positions_df.select(geo.haversine_km(*"abcd")).collect()
    ]
    assert distances == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        None,
    ]


def test_json_parsing_accepts_only_a_single_well_formed_object(check):
    # The malformed payloads are synthetic.
    malformed = ['{"a": 1', '{"a": 1} x', '{"a": 1}{}', '{"a": 1},{}']
    malformed += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"b": "\t"}']
    non_objects = ['[{"a": 1}]', "[]", "null", "1", '"x"', "", None]
    cases = {
        " {}\n": True,
        '{"a": "wrong type"}': True,
        **dict.fromkeys(malformed + non_objects, False),
    }
    check(json_text.is_json_object, cases)
    check(
        lambda text: json_text.parse_json_object(text, "struct<a int>").isNotNull(),
        cases,
    )
    check(
        lambda text: json_text.parse_json_object(
            text, "map<string, string>"
        ).isNotNull(),
        cases,
    )


def test_json_type_mismatch_nulls_only_the_affected_field(check):
    cases = {
        '{"a": "x", "c": {"d": 1}, "b": "kept"}': (None, "kept", None),
        '{"a": 1, "c": [2]}': (1, None, [2]),
    }
    check(
        lambda text: json_text.parse_json_object(
            text, "struct<a int, b string, c array<int>>"
        ),
        cases,
    )


def test_canonical_hash_ignores_whitespace_and_key_order(check):
    digest = hashlib.sha256(
        rb'{"a": {"x": [true, null], "y": "\u00e9/\n\ud83d\ude00"}, "b": 1}'
    ).hexdigest()
    document = '{\n "b":1, "hash": "?",\n "a": {"y":"é/\\n😀","x":[true,null]}}'
    check(
        lambda text: json_text.canonical_sha256(text, "hash"),
        {document: digest, "[]": None, "{": None, None: None},
    )
