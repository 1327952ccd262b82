from datetime import date

from pyspark.sql.functions import lit

from tarnhouse.operators.checks import Check, run_checks
from tarnhouse.sources.literals import create_literal_df

CHECKS = [
    Check("sales", "unique", ("id",)),
    Check("sales", "unique", ("id", "day")),
    Check("sales", "not_null", ("id",)),
    Check("sales", "accepted_range", ("amount",), at_least=0),
    Check("sales", "accepted_values", ("id",), values=("a",)),
    Check("sales", "relationships", ("id",), parent=("known", "id")),
    Check("sales", "no_gaps", ("day",)),
    Check("sales", "coverage", ("day",), at_least=10),
]


def models(spark):
    june_1 = date(2026, 6, 1)
    june_5 = date(2026, 6, 5)
    sales = [
        ("a", -1, june_1),
        ("a", 0, june_5),
        ("a", None, None),
        ("b", 1, june_1),
        (None, 1, None),
        (None, 1, None),
    ]
    return {
        "sales": create_literal_df(spark, sales, "id string, amount int, day date"),
        "known": create_literal_df(spark, [("b",), ("b",), (None,)], "id string"),
    }


def test_checks_count_failures_and_nulls_fail_only_not_null(spark):
    assert [result.failures for result in run_checks(CHECKS, models(spark))] == [
        1,
        0,
        2,
        1,
        1,
        3,
        3,
        8,
    ]


def test_empty_model_fails_only_coverage_check(spark):
    empty_models = {name: df.filter(lit(False)) for name, df in models(spark).items()}
    assert [result.status for result in run_checks(CHECKS, empty_models)] == [
        "pass"
    ] * 7 + ["fail"]


def test_check_error_does_not_affect_other_checks_in_same_scan(spark):
    checks = [
        Check("sales", "not_null", ("misspelt",)),
        Check("sales", "not_null", ("id",)),
    ]
    assert [result.status for result in run_checks(checks, models(spark))] == [
        "error",
        "fail",
    ]


def test_unique_check_error_does_not_affect_other_models(spark):
    keys = [("sales", "misspelt"), ("sales", "day"), ("known", "id")]
    checks = [Check(model, "unique", (column,)) for model, column in keys]
    assert [result.failures for result in run_checks(checks, models(spark))] == [
        None,
        1,
        1,
    ]
