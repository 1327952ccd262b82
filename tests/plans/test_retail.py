from datetime import date, datetime
from decimal import Decimal

import pytest

from tarnhouse.operators.versioning import add_version_columns
from tarnhouse.plans.retail import drops, jobs
from tarnhouse.sources import raw
from tarnhouse.sources.raw import (
    BRANDS,
    CUSTOMER_HISTORY,
    ORDER_HISTORY,
    PRODUCT_HISTORY,
)
from tarnhouse.sources.tables import Table
from tarnhouse.specs import SpecError
from tests.comparing import assert_same_rows, values
from tests.landing import corrupt_files


@pytest.fixture
def shops(landing):
    landing.add(
        BRANDS,
        {"brand": "Acme", "source_system": "inhouse"},
        {"brand": "Bolt", "source_system": "hosted"},
    )
    return landing


def test_rejected_record_reports_first_failed_validation(spark, shops, lake):
    orders = [
        {"order_id": "1", "order_total": "10.005", "item_count": "", "extra": 1},
        '{"order_id": "2"',
        {"order_id": "", "order_total": "junk"},
        {"order_id": "4", "order_total": "12345678901"},
        {"order_id": "5", "item_count": "1.0"},
    ]
    shops.add_feed("shop_orders", *orders, subject="Acme")
    shops.add_feed("shop_orders", None, subject="Nobody")

    log_df = jobs.shop_drop_load(spark, shops.dir, lake.root).orderBy("record_id")
    expected_outcomes = [
        "loaded",
        "unreadable",
        "no_key",
        "bad_number",
        "bad_number",
        "unknown_brand",
    ]
    assert [row.outcome for row in log_df.collect()] == expected_outcomes
    assert values(
        lake.table("rdl/order_history").read(), "order_id", "total_amount"
    ) == [("1", Decimal("10.01"))]
    assert '{"order_id": "2"' in values(
        lake.table("rdl/shop_drop_log").read(), "rejected_payload"
    )


def test_shop_load_is_idempotent_across_restarts_and_reruns(
    spark, shops, lake, monkeypatch
):
    original_append = Table.append

    def fail_on_log_append(table, df, **metadata):
        if table.path.endswith("shop_drop_log"):
            raise InterruptedError
        return original_append(table, df, **metadata)

    shops.add_feed("shop_orders", {"order_id": "1"}, {"order_id": "1"}, subject="Acme")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_log_append)
        jobs.shop_drop_load(spark, shops.dir, lake.root)
    jobs.shop_drop_load(spark, shops.dir, lake.root)
    shops.add_feed("shop_orders", {"id": "2"}, subject="Bolt")

    assert jobs.shop_drop_load(spark, shops.dir, lake.root).count() == 3
    versions_df = jobs.order_versions(spark, shops.dir, lake.root)
    assert values(versions_df, "order_id", "row_version") == [
        ("1", 1),
        ("1", 2),
        ("2", 1),
    ]
    assert spark.table("rdl_order_versions").count() == 3


def test_unknown_brand_records_are_loaded_once_brand_is_registered(spark, shops, lake):
    shops.add_feed("shop_orders", {"order_id": "1"}, subject="Newcomer")
    assert values(jobs.shop_drop_load(spark, shops.dir, lake.root), "outcome") == [
        "unknown_brand"
    ]
    shops.add(BRANDS, {"brand": "Newcomer", "source_system": "inhouse"})
    assert values(jobs.shop_drop_load(spark, shops.dir, lake.root), "outcome") == [
        "loaded"
    ]


def test_new_platform_requires_only_a_registry_entry(spark, landing, tmp_path):
    registry_path = tmp_path / "platforms.toml"
    registry_path.write_text(
        '[feeds]\norders = "shop_orders"\n[platforms.market.orders]\norder_id = "ref"\n'
    )
    landing.add(BRANDS, {"brand": "Stall", "source_system": "market"})
    landing.add_feed("shop_orders", {"ref": "A1"}, subject="Stall")
    assert values(
        jobs.shop_drop_load(spark, landing.dir, spec_path=str(registry_path)),
        "natural_key",
    ) == ["A1"]

    registry_path.write_text(
        '[feeds]\norders = "shop_orders"\n[platforms.market.orders]\norder_idd = "ref"\n'
    )
    with pytest.raises(SpecError, match="order_idd"):
        drops.load_shop_datasets(str(registry_path))


def test_schema_drift_flags_renamed_key_as_missing_and_unexpected_but_ignores_nulls(
    spark, shops
):
    valid_payload = dict.fromkeys(
        drops.load_shop_datasets()["customers"].payload_keys["hosted"].values()
    )
    renamed_payload = {key.replace("city", "City"): None for key in valid_payload}
    shops.add_feed(
        "shop_customers",
        valid_payload,
        renamed_payload,
        '{"junk": 1} trailing',
        subject="Bolt",
    )
    drift_df = jobs.shop_schema_drift(spark, shops.dir)
    assert values(drift_df, "payload_key", "drift", "records") == [
        ("City", "unexpected", 1),
        ("city", "missing", 1),
    ]


def test_incremental_merge_is_order_independent_and_idempotent(spark, shops, lake):
    shops.add_history(
        ORDER_HISTORY,
        *[{"order_id": key, "status": "stored"} for key in ("a", "b", None)],
        day=10
    )
    shops.add_feed(
        "shop_orders",
        *[{"order_id": key, "order_status": "new"} for key in "ac"],
        day=20,
        subject="Acme"
    )
    jobs.orders_incremental_merge(spark, shops.dir, lake.root)
    shops.add_feed(
        "shop_orders",
        *[{"order_id": key, "order_status": "old"} for key in "abc"],
        day=5,
        subject="Acme"
    )
    shops.add_feed("shop_orders", {"order_id": "c"}, day=20, subject="Acme")

    merged_df = jobs.orders_incremental_merge(spark, shops.dir, lake.root)
    assert values(merged_df, "order_nk", "status", "merge_action") == [
        (None, "stored", "kept"),
        ("a", "new", "updated"),
        ("b", "stored", "kept"),
        ("c", None, "inserted"),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_key_versioning_matches_window_versioning(spark, small_tables):
    history_df = ORDER_HISTORY.read(spark, small_tables)
    actual, expected = [
        add_version_columns(history_df, ORDER_HISTORY, threshold).collect()
        for threshold in (4, 10**9)
    ]
    assert_same_rows(actual, expected)


def test_customers_are_deduplicated_by_exact_email_with_nulls_equal(spark, landing):
    # Synthetic accounts.
    landing.add_history(
        CUSTOMER_HISTORY,
        {"customer_id": "old", "email": "a@x.example", "signup_date": "2020-01-01"},
        {
            "customer_id": "new",
            "email": "a@x.example",
            "signup_date": "2021-01-01",
            "is_subscribed": "Y",
        },
        {
            "customer_id": "upper",
            "email": "A@x.example",
            "is_subscribed": "Y",
            "source_system": "hosted",
        },
        {"customer_id": "none 1", "signup_date": "junk"},
        {"customer_id": "none 2"},
    )
    opt_ins = values(
        jobs.dim_customers(spark, landing.dir), "customer_nk", "is_marketing_opted_in"
    )
    assert opt_ins == [("new", True), ("none 1", None), ("upper", False)]


def test_identity_clusters_match_historical_contacts_and_ignore_placeholders(
    spark, landing
):
    # Synthetic accounts.
    landing.add_history(
        CUSTOMER_HISTORY,
        {"customer_id": "1", "email": " A@x.example"},
        {"customer_id": "2", "email": "a@x.example", "brand": "Bolt"},
        {
            "customer_id": "2",
            "email": "none@shop.example",
            "phone": "555",
            "brand": "Bolt",
        },
        {"customer_id": "3", "email": "", "phone": "555 "},
        {"customer_id": "4", "email": "None@shop.example", "phone": ""},
        {"customer_id": "5", "email": "555", "phone": ""},
    )
    clusters_df = jobs.customer_identity_clusters(spark, landing.dir)
    assert values(clusters_df, "customer_id", "cluster_accounts", "cluster_brands") == [
        ("1", 3, 2),
        ("2", 3, 2),
        ("3", 3, 2),
        ("4", 1, 1),
        ("5", 1, 1),
    ]


def test_reverting_to_previous_price_starts_new_validity_period(spark, landing):
    for day, price in enumerate([10, 10, 8, 10], start=1):
        landing.add_history(
            PRODUCT_HISTORY,
            {"product_id": "p", "current_price": Decimal(price)},
            day=day,
        )
    periods_df = jobs.product_change_history(spark, landing.dir)
    assert values(periods_df, "valid_to", "load_days", "price_change") == [
        (date(2026, 6, 3), 2, None),
        (date(2026, 6, 4), 1, -2),
        (date(9999, 12, 31), 1, 2),
    ]


def test_refresh_registers_table_adds_audit_timestamp_and_runs_data_tests(
    spark, landing, lake
):
    landing.add_history(
        ORDER_HISTORY,
        {"order_id": "1", "total_amount": Decimal(-5)},
        {"order_id": None},
    )
    jobs.fact_orders(spark, landing.dir, lake.root)
    assert (
        spark.table("odl.fact_orders").filter("dwh_created_at IS NOT NULL").count() == 2
    )
    failures = {
        result["test"]: result["failures"]
        for result in lake.latest_manifest("fact_orders_tests")["results"]
    }
    assert failures == {"unique": 0, "not_null": 1, "accepted_range": 1}


def test_refresh_counts_invalid_rows_without_rereading_table(
    spark, landing, lake, monkeypatch
):
    landing.add_history(
        ORDER_HISTORY,
        {"order_id": "1", "total_amount": Decimal(-5)},
        {"order_id": None},
    )
    monkeypatch.setattr(
        "tarnhouse.plans.warehouse.storage.WarehouseTable.decode",
        lambda _, df, metrics: df.limit(0),
    )
    jobs.fact_orders(spark, landing.dir, lake.root)
    failures = {
        result["test"]: result["failures"]
        for result in lake.latest_manifest("fact_orders_tests")["results"]
    }
    assert failures["not_null"] == failures["accepted_range"] == 1


def test_incremental_load_reads_only_new_files(spark, shops, lake):
    loaded_file = shops.add_feed("shop_orders", {"order_id": "1"}, subject="Acme")
    jobs.shop_drop_load(spark, shops.dir, lake.root)
    corrupt_files([loaded_file])
    shops.add_feed("shop_orders", {"order_id": "2"}, subject="Acme")
    assert values(jobs.shop_drop_load(spark, shops.dir, lake.root), "natural_key") == [
        "1",
        "2",
    ]


def test_incremental_merge_applies_new_history_without_rereading_processed_files(
    spark, shops, lake
):
    history_file = shops.add(
        ORDER_HISTORY, {"status": "first"}, brand="Acme", ingest_date=date(2026, 5, 1)
    )
    feed_file = shops.add_feed(
        "shop_orders", {"order_id": "a"}, {"order_id": "b"}, day=10, subject="Acme"
    )
    jobs.orders_incremental_merge(spark, shops.dir, lake.root)
    corrupt_files([history_file, feed_file])
    shops.add_history(ORDER_HISTORY, {"order_id": "a", "status": "older"}, day=5)
    shops.add_history(
        ORDER_HISTORY,
        {"order_id": "b", "status": "newer"},
        {"status": "second"},
        day=15,
    )
    merged_df = jobs.orders_incremental_merge(spark, shops.dir, lake.root)
    expected = [
        (None, "second", "kept"),
        ("a", None, "updated"),
        ("b", "newer", "kept"),
    ]
    assert values(merged_df, "order_nk", "status", "merge_action") == expected


def test_trading_weeks_and_bank_holidays_are_derived_for_any_year(spark, landing):
    order_dates = [
        "1999-12-28",
        "2025-12-25",
        "2025-12-26",
        "2025-12-27",
        "2031-04-11",
        "junk",
    ]
    landing.add_history(
        ORDER_HISTORY,
        *[{"order_id": day, "order_timestamp": day} for day in order_dates]
    )
    weekly_df = jobs.sales_by_trading_week(spark, landing.dir)
    assert values(
        weekly_df,
        "iso_week",
        "fiscal_year",
        "order_count",
        "weekend_orders",
        "bank_holiday_orders",
    ) == [
        (None, None, 1, 0, 0),
        ("1999-52", "FY1999-00", 1, 0, 1),
        ("2025-52", "FY2025-26", 3, 1, 2),
        ("2031-15", "FY2031-32", 1, 0, 1),
    ]


def test_duplicate_delivery_counts_once_for_latest_merchant_and_route(spark, landing):
    common = {"ingested_at": datetime(2026, 6, 1)}
    landing.add(
        raw.MERCHANT_PROFILES,
        {"record_id": 1, "merchant_id": "m", "name": "Old", "trust_score": 5},
        **common
    )
    landing.add(
        raw.MERCHANT_PROFILES,
        {"record_id": 2, "merchant_id": "m", "name": "New"},
        {"record_id": 3},
        **common
    )
    landing.add(
        raw.TRADE_ROUTES, {"record_id": 1, "route_id": "idle", "name": "Idle"}, **common
    )
    landing.add_feed("work_sessions", {"session_id": "s"})
    columns = (
        "record_id",
        "delivery_id",
        "route_id",
        "merchant_id",
        "session_id",
        "revenue_gbp",
    )
    deliveries = [
        (1, "a", "idle", "m", "s", 99),
        (2, "a", "r", "m", "s", 10),
        (3, "b", "r", None, "unknown", -3),
    ]
    deliveries += [(4, "c", "r", "m", "s", None), (5, None, "r", "m", "s", 50)]
    landing.add(
        raw.ROUTE_DELIVERIES,
        *[dict(zip(columns, delivery, strict=True)) for delivery in deliveries],
        **common
    )
    reports_df = jobs.merchant_trade_reports(spark, landing.dir)
    metric_columns = "total_sessions", "delivery_count", "total_revenue_gbp"
    assert values(reports_df, "entity_id", "name", "trust_score", *metric_columns) == [
        (None, None, None, 0, 1, -3),
        ("idle", "Idle", None, 0, 0, 0),
        ("m", "New", None, 1, 2, 10),
        ("r", None, None, 1, 3, 7),
    ]
