"""Tests that the daily build minimises table scans. All records are synthetic."""

from datetime import date
from decimal import Decimal

from tarnhouse.operators import checks
from tarnhouse.operators.checks import Check
from tarnhouse.plans.marketing import marts
from tarnhouse.plans.retail.models import fact_orders
from tarnhouse.plans.run import Run
from tarnhouse.plans.warehouse import jobs
from tarnhouse.plans.warehouse.refresh import store_and_count_failures
from tarnhouse.sources.raw import ORDER_HISTORY, WEB_SESSIONS
from tarnhouse.sources.tables import Table
from tests.comparing import values

DAY = date(2026, 6, 1)


def record_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_build_reuses_aggregates_and_counts_with_null_and_duplicate_ids(
    spark, landing, lake, monkeypatch
):
    orders = [
        {"order_id": order_id, "total_amount": Decimal(-1)}
        for order_id in ("a", "a", "b", None, None)
    ]
    landing.add_history(ORDER_HISTORY, *orders)
    paid = {
        "session_id": "s",
        "channel_group": "Paid Search",
        "is_engaged_session": True,
        "revenue": Decimal(2),
    }
    sessions = [
        paid,
        paid,
        {"channel_group": "Paid Search", "utm_source": "x"},
        {"revenue": Decimal(5)},
    ]
    landing.add(WEB_SESSIONS, *sessions, brand="Unlisted", date_nk=DAY, ingest_date=DAY)

    write_calls = record_calls(monkeypatch, Table, "replace")
    check_calls = record_calls(monkeypatch, checks, "_count_failures")
    count_calls = record_calls(monkeypatch, type(spark.range(0)), "count")
    row_counts = dict(
        values(
            jobs.warehouse_daily_build(spark, landing.dir, lake.root),
            "model",
            "row_count",
        )
    )

    def get_consumers(fact):
        consumers = [
            table
            for table, df, *_ in write_calls
            if any(f"/{fact}/" in file for file in df.inputFiles())
        ]
        return {table.path.rpartition("/")[2] for table in consumers}

    assert get_consumers("fact_google_ads") == {"mart_campaign_performance"}
    assert get_consumers("fact_web_sessions") == {
        "mart_marketing_roas",
        "mart_marketing_summary",
    }
    check_types = [{check.test for check in group} for group, _ in check_calls]
    assert check_types.count({"unique"}) == 1 and set().union(*check_types).isdisjoint(
        {"not_null", "accepted_range"}
    )
    assert not any(
        {"order_id", "row_version"} <= set(df.columns) for (df,) in count_calls
    )

    assert (
        row_counts["order_versions"],
        row_counts["customer_versions"],
        row_counts["fact_orders"],
    ) == (5, 0, 3)
    funnel = values(
        marts.mart_funnel_metrics.read(lake),
        "channel",
        "f3_sessions",
        "f4_engaged_sessions",
        "f8_revenue",
    )
    assert funnel == [(None, 2, 2, 4), ("x", 1, 0, 0)]
    assert values(
        marts.mart_channel_performance.read(lake), "sessions", "conversions", "revenue"
    ) == [(4, None, 9)]

    def read_check_results():
        return values(
            lake.table("quality/daily_build").read(),
            "model",
            "test",
            "column_name",
            "failures",
        )

    write_time_results = read_check_results()
    assert ("fact_orders", "accepted_range", "total_amount", 3) in write_time_results
    assert ("fact_web_sessions", "unique", "session_sk", 1) in write_time_results
    jobs.warehouse_daily_build(spark, landing.dir, lake.root)
    assert read_check_results() == write_time_results


def test_raw_checks_share_one_scan_per_history_table(
    spark, tiny_tables, monkeypatch, capsys
):
    write_calls = record_calls(monkeypatch, Table, "replace")
    jobs.raw_layer_test_report(spark, tiny_tables)
    ((_, report_df),) = write_calls
    report_df.explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert sum("product_id" in scan for scan in scans) == 1
    assert (
        sum("ingest_date" in scan for scan in scans if "order_timestamp" not in scan)
        == 3
    )


def test_check_on_missing_or_incompatible_column_does_not_fail_write(
    spark, landing, lake
):
    landing.add_history(ORDER_HISTORY, {"order_id": "a", "status": "no number"})
    valid_check = Check("fact_orders", "not_null", ("total_amount",))
    bad_name_check = Check("fact_orders", "not_null", ("misspelt",))
    bad_type_check = Check("fact_orders", "accepted_range", ("status",), at_least=0)
    run = Run(spark, landing.dir, lake.root)
    assert store_and_count_failures(
        run, fact_orders, [bad_name_check, valid_check, bad_type_check]
    ) == {valid_check: 1}
    assert values(fact_orders.read(lake), "order_nk") == ["a"]
