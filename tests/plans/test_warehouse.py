from datetime import date

import pytest

from tarnhouse.plans.build import BuildError
from tarnhouse.plans.marketing import expected_sql as marketing_sql
from tarnhouse.plans.retail import expected_sql as retail_sql
from tarnhouse.plans.warehouse import jobs, layers
from tarnhouse.plans.warehouse.expected_sql import (
    RAW_LAYER_TEST_REPORT,
    WAREHOUSE_DAILY_BUILD,
)
from tarnhouse.plans.warehouse.refresh import load_checks
from tarnhouse.sources.raw import BRANDS, CREATOR_POSTS, CUSTOMER_HISTORY, ORDER_HISTORY
from tarnhouse.specs import SpecError
from tests.comparing import assert_matches_sql, values


def get_models_by_outcome(outcome, lake):
    return {
        name
        for name, state in lake.latest_manifest("warehouse_daily_build")[
            "models"
        ].items()
        if state == outcome
    }


def test_build_continues_after_failure_and_rerun_builds_only_remaining_models(
    spark, landing, tiny_tables, lake
):
    landing.copy(tiny_tables)
    # Deliberately corrupt the file to make one model fail.
    corrupt_file = landing.add(CREATOR_POSTS)
    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_text("no Parquet file")
    with pytest.raises(BuildError, match="fact_influencer_performance"):
        jobs.warehouse_daily_build(spark, landing.dir, lake.root)
    skipped_models = {
        "mart_influencer_roi",
        "mart_marketing_spend_daily",
        "mart_channel_performance",
        "mart_marketing_summary",
    }
    assert get_models_by_outcome("skipped", lake) == skipped_models

    corrupt_file.write_bytes(original_bytes)
    summary_df = jobs.warehouse_daily_build(spark, landing.dir, lake.root)
    assert get_models_by_outcome("built", lake) == skipped_models | {
        "fact_influencer_performance"
    }
    assert_matches_sql(summary_df, WAREHOUSE_DAILY_BUILD, landing.dir)
    assert "error" not in values(lake.table("quality/daily_build").read(), "status")
    assert_matches_sql(
        lake.table("quality/raw_layer").read(), RAW_LAYER_TEST_REPORT, landing.dir
    )

    for model in layers.TABLES:
        if sql := (vars(retail_sql) | vars(marketing_sql)).get(model.name.upper()):
            assert_matches_sql(model.read(lake), sql, landing.dir)


def test_select_rebuilds_model_with_or_without_downstream_models(spark, landing, lake):
    landing.add_history(ORDER_HISTORY, {"order_id": "1"})
    summary_df = jobs.warehouse_daily_build(
        spark, landing.dir, lake.root, select=["fact_orders"], downstream=True
    )
    assert values(summary_df, "model") == [
        "fact_orders",
        "mart_daily_sales",
        "mart_revenue_by_brand",
    ]

    landing.add_history(ORDER_HISTORY, {"order_id": "2"})
    jobs.warehouse_daily_build(
        spark, landing.dir, lake.root, select=["mart_daily_sales"]
    )
    assert get_models_by_outcome("built", lake) == {"mart_daily_sales"}
    assert values(spark.table("adl.mart_daily_sales"), "order_count") == [1]

    with pytest.raises(SpecError, match="fact_order'"):
        jobs.warehouse_daily_build(spark, landing.dir, lake.root, select=["fact_order"])


def test_all_core_checks_are_reported_for_empty_models(spark, landing):
    assert (
        values(jobs.warehouse_test_report(spark, landing.dir), "status")
        == ["pass"] * 27
    )


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ('{ test = "uniq", on = "id" }', "uniq"),
        ('{ test = "accepted_range", on = "id" }', "at_least"),
        ('{ test = "unique", on = "id", severity = "fatal" }', "fatal"),
    ],
)
def test_invalid_check_config_is_rejected(tmp_path, entry, complaint):
    spec = tmp_path / "tests.toml"
    spec.write_text(f"[core]\nfact_orders = [{entry}]\n")
    with pytest.raises(SpecError, match=complaint):
        load_checks(spec_path=str(spec))


def test_export_overwrites_only_its_date_and_excludes_pii_columns(
    spark, landing, tmp_path
):
    def run_export(day):
        jobs.warehouse_export(
            spark,
            landing.dir,
            export_dir=str(tmp_path / "out"),
            export_date=date(2026, 7, day),
        )

    def read_export(day):
        return spark.read.parquet(
            str(tmp_path / f"out/odl/dim_customers/2026-07-0{day}")
        )

    # The customer accounts are synthetic test data.
    landing.add_history(CUSTOMER_HISTORY, {"customer_id": "1", "email": "a@x.example"})
    run_export(4)
    run_export(5)
    landing.add_history(CUSTOMER_HISTORY, {"customer_id": "2", "email": "b@x.example"})
    run_export(5)
    assert (
        values(read_export(4), "customer_nk"),
        values(read_export(5), "customer_nk"),
    ) == (["1"], ["1", "2"])
    assert {"email", "first_name", "last_name", "phone"}.isdisjoint(
        read_export(5).columns
    )


def test_raw_checks_count_duplicates_and_missing_dates_per_brand_including_empty_brands(
    spark, landing
):
    landing.add(BRANDS, {"brand": "Silent"})
    landing.add_history(
        ORDER_HISTORY,
        *[{"order_id": order_id} for order_id in ("a", "a", "a", "A", None, None)],
    )
    landing.add_history(ORDER_HISTORY, {"order_id": "a"}, day=4)
    report_df = jobs.raw_layer_test_report(spark, landing.dir).filter(
        "model LIKE '%order%'"
    )
    assert values(report_df, "brand", "test", "rows_tested", "failures", "status") == [
        (None, "no_missing_order_date", 3, 0, "pass"),
        ("Acme", "no_duplicate_order_id", 7, 1, "fail"),
        ("Acme", "no_missing_ingest_date", 7, 2, "fail"),
        ("Silent", "no_duplicate_order_id", 0, 0, "pass"),
        ("Silent", "no_missing_ingest_date", 0, 0, "pass"),
    ]
