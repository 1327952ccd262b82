"""Raw layer data quality tests that check each brand's loads for duplicate records and missing dates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from tarnhouse.functions.parsing import or_zero
from tarnhouse.operators.combining import union_all
from tarnhouse.plans.run import Run
from tarnhouse.plans.warehouse import layers
from tarnhouse.sources.raw import BRANDS
from tarnhouse.specs import validate_choice, validate_fields, load_spec

RESULTS_TABLE = "quality/raw_layer"


class RawTest(NamedTuple):
    """An entry of specs/raw_layer_tests.toml, where the fields are explained."""

    model: str
    per_brand: bool
    test: str
    on: str
    severity: str


def load_raw_tests(spec_path: str | None = None) -> list[RawTest]:
    """Load the test definitions from `spec_path`, or from the packaged file by default."""
    tests = []
    for model, section in load_spec("raw_layer_tests.toml", spec_path).items():
        validate_choice("the tested model", model, layers.MODELS)
        validate_fields(f"the tests of {model}", section, {"per_brand", "tests"}, set())
        for entry in section["tests"]:
            validate_fields(
                f"a test of {model}", entry, {"test", "on", "severity"}, set()
            )
            validate_choice(
                f"a test of {model}", entry["test"], ("no_duplicate", "no_missing")
            )
            validate_choice(
                f"the severity of a test of {model}",
                entry["severity"],
                ("error", "warning"),
            )
            tests.append(RawTest(model, section["per_brand"], **entry))
    return tests


def store_results(run: Run, tests: Sequence[RawTest]) -> DataFrame:
    """Run the tests, make their results the table `quality/raw_layer`, and return it."""

    def read_test_input(test: RawTest) -> DataFrame:
        model = layers.get_model(test.model)
        # A versions view has the same rows as its history table, so tests on history columns can skip version numbering.
        if (
            model in layers.VIEWS
            and test.on in (history_df := run.rows(model.inputs[0])).columns
        ):
            return history_df
        return run.rows(model)

    table = run.lake.table(RESULTS_TABLE)
    brands_df = run.rows(BRANDS)
    table.replace(
        union_all(
            evaluate_tests(group, read_test_input(group[0]), brands_df)
            for group in _group_tests_by_scan(tests)
        )
    )
    return table.read()


def rows_tested(run: Run) -> dict[str, int]:
    """Return each model's row count from the stored test results. Every test covers all rows of its model."""
    totals_df = (
        run.lake.table(RESULTS_TABLE)
        .read()
        .dropDuplicates(["model", "brand"])
        .groupBy("model")
        .sum("rows_tested")
    )
    return dict(totals_df.collect())


def _group_tests_by_scan(tests: Sequence[RawTest]) -> list[list[RawTest]]:
    """Group tests that can share one scan. A duplicate check also yields the ingest dates needed for a gap check."""
    scan_groups = [[test] for test in tests if test.test == "no_duplicate"]
    groups_by_scan_key = {
        (group[0].model, group[0].per_brand, "ingest_date"): group
        for group in scan_groups
    }
    for test in tests:
        if test.test == "no_missing":
            if group := groups_by_scan_key.get((test.model, test.per_brand, test.on)):
                group.append(test)
            else:
                scan_groups.append([test])
    return scan_groups


def evaluate_tests(
    tests: Sequence[RawTest], df: DataFrame, brands_df: DataFrame
) -> DataFrame:
    """Evaluate tests that share a scan. Each returns one row per brand, or one overall, even if there is no data."""
    first_test = tests[0]
    group_cols = ["brand"] if first_test.per_brand else []
    if first_test.test == "no_duplicate":
        date_col = "ingest_date"
        key_counts_df = df.groupBy(*group_cols, first_test.on, date_col).count()
        duplicate_count = count_if((col("count") > 1) & col(first_test.on).isNotNull())
        daily_counts_df = key_counts_df.groupBy(*group_cols, date_col).agg(
            F.sum("count").alias("count"), duplicate_count.alias("repeats")
        )
    else:
        date_col = first_test.on
        daily_counts_df = df.groupBy(*group_cols, date_col).count()
    if first_test.per_brand:
        daily_counts_df = union_all([daily_counts_df, brands_df.select("brand")])

    failure_exprs = {
        "no_duplicate": F.sum("repeats"),
        "no_missing": datediff(F.max(date_col), F.min(date_col)) + 1 - count(date_col),
    }
    result_structs = [
        struct(
            lit(f"{test.test}_{test.on}").alias("test"),
            lit(test.severity).alias("severity"),
            or_zero(F.sum("count")).alias("rows_tested"),
            or_zero(failure_exprs[test.test]).alias("failures"),
        )
        for test in tests
    ]
    results_df = (
        daily_counts_df.groupBy(*group_cols)
        .agg(array(*result_structs).alias("outcomes"))
        .select(
            lit(first_test.model).alias("model"),
            (
                col("brand")
                if first_test.per_brand
                else lit(None).cast("string").alias("brand")
            ),
            inline("outcomes"),
        )
    )
    return results_df.withColumn(
        "status", when(col("failures") == 0, "pass").otherwise("fail")
    )
