import math
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import avg, coalesce, col, lit

from tarnhouse.plans.marketing import conversion, jobs, lookups
from tarnhouse.sources.raw import AD_REPORTS, WEB_SESSIONS
from tests.comparing import connect_duckdb, values

APRIL, JUNE = date(2026, 4, 1), date(2026, 6, 1)


def area_under_roc(scores, labels):
    positives = sum(labels)
    positive_rank_sum = pd.Series(scores).rank()[list(labels)].sum()
    return (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(scores, labels):
    return -sum(
        math.log(score if label else 1 - score)
        for score, label in zip(scores, labels, strict=True)
    )


def test_rolling_average_skips_missing_days_and_warns_on_date_gap(spark, landing, lake):
    spend_by_day = {1: Decimal(1), 2: None, 20: Decimal(2)}
    ad_rows = [
        {"date_nk": date(2026, 6, day), "spend": spend}
        for day, spend in spend_by_day.items()
    ]
    landing.add(AD_REPORTS, *ad_rows, platform="Meta Ads", brand="Acme", impressions=0)
    daily_rows = (
        jobs.mart_marketing_spend_daily(spark, landing.dir, lake.root)
        .orderBy("date_nk")
        .collect()
    )
    assert [(row.spend_7d_avg, row.cpm) for row in daily_rows] == [
        (1.0, None),
        (1.0, None),
        (1.5, None),
    ]
    (gap_result,) = lake.latest_manifest("mart_marketing_spend_daily_tests")["results"]
    assert (gap_result["severity"], gap_result["failures"]) == ("warning", 17)


def test_roas_keeps_unmatched_spend_and_unmatched_sessions(spark, landing):
    landing.add(
        AD_REPORTS,
        {"platform": "TikTok Ads", "spend": Decimal(5)},
        brand="Acme",
        date_nk=JUNE,
    )
    unmapped_session = {
        "session_id": "s",
        "channel_group": "Paid Search",
        "transactions": 1,
        "revenue": Decimal(9),
    }
    landing.add(
        WEB_SESSIONS, unmapped_session, unmapped_session, brand="Acme", date_nk=JUNE
    )
    roas_df = jobs.mart_marketing_roas(spark, landing.dir)
    assert values(
        roas_df,
        "channel",
        "sessions",
        "revenue_attributed",
        "roas",
        "cost_per_acquisition",
    ) == [
        (None, 1, 18, None, None),
        ("TikTok Ads", 0, 0, 0.0, None),
    ]


def test_dim_campaigns_handles_short_ad_ids_and_missing_names(spark, landing):
    ad_rows = [
        {"ad_id": "a-b"},
        {"ad_id": "a-b-", "campaign_name": "NonBranded Sale"},
        {"ad_id": None},
    ]
    landing.add(AD_REPORTS, *ad_rows, platform="TikTok Ads", brand="Acme", date_nk=JUNE)
    campaigns_df = jobs.dim_campaigns(spark, landing.dir)
    assert values(campaigns_df, "campaign_nk", "campaign_type") == [
        (None, "Other"),
        ("a-b-", "Brand"),
    ]


def test_fact_jobs_publish_their_lookup_tables(spark, landing, lake):
    jobs.fact_google_ads(spark, landing.dir, lake.root)
    jobs.fact_web_sessions(spark, landing.dir, lake.root)
    assert spark.table("odl.map_channel_grouping").count() == len(
        lookups.CHANNEL_GROUPS
    )
    assert spark.table("odl.map_utm_sources").count() == len(lookups.TRAFFIC_SOURCES)


def test_audience_estimates_are_within_five_percent(spark, small_tables):
    exact_counts = connect_duckdb(small_tables).sql(
        """SELECT date_trunc('month', date_nk)::DATE AS month_start, brand, count(*), count(DISTINCT user_pseudo_id),
            count(DISTINCT session_id), count(DISTINCT session_id) FILTER (transactions > 0)
        FROM web_sessions GROUP BY CUBE (month_start, brand)"""
    )
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    estimates = jobs.approx_monthly_audience(spark, small_tables).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        assert row.session_rows == expected[row[:2]][0]
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.05)


def test_audience_is_zero_for_empty_input_or_null_ids(spark, landing):
    assert jobs.approx_monthly_audience(spark, landing.dir).collect() == [
        (None, None, 0, 0, 0, 0)
    ]
    landing.add(WEB_SESSIONS, {"session_id": ""}, brand="Acme", date_nk=JUNE)
    assert {
        row[2:] for row in jobs.approx_monthly_audience(spark, landing.dir).collect()
    } == {(1, 0, 1, 0)}


def test_conversion_model_generalizes_to_holdout_despite_training_outliers(
    spark, small_tables, landing, lake
):
    landing.copy(small_tables, WEB_SESSIONS)
    outliers = [{"page_views": 2**31, "session_duration_seconds": -1}] * 300
    landing.add(WEB_SESSIONS, *outliers, brand="Acme", date_nk=APRIL)
    scored_df = jobs.session_conversion_model(spark, landing.dir, lake.root)
    scores, labels = zip(
        *scored_df.select("probability", "converted").collect(), strict=True
    )
    labeled_df = conversion.add_conversion_label(WEB_SESSIONS.read(spark, landing.dir))
    holdout = (
        labeled_df.where("date_nk >= '2026-05-01'")
        .select(coalesce("page_views", lit(0)), "converted")
        .collect()
    )
    base_rate = (
        labeled_df.where("date_nk < '2026-05-01'")
        .agg(avg(col("converted").cast("int")))
        .first()[0]
    )

    assert len(scores) == len(holdout)
    assert (
        area_under_roc(scores, labels)
        >= area_under_roc(*zip(*holdout, strict=True)) - 0.01
    )
    assert log_loss(scores, labels) < log_loss([base_rate] * len(labels), labels)
    reported_auc = lake.latest_manifest("session_conversion_model")["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(scores, labels), abs=1e-3)


def test_saved_model_scores_edge_case_sessions_without_retraining(
    spark, landing, lake, monkeypatch
):
    landing.add(
        WEB_SESSIONS, {"page_views": 1}, {"page_views": 2}, brand="Acme", date_nk=APRIL
    )
    jobs.session_conversion_model(spark, landing.dir, lake.root)

    monkeypatch.delattr(conversion, "train")
    edge_cases = [
        {},
        {"transactions": 1},
        {"page_views": -3, "utm_source": "unseen"},
        {"page_views": 2**63 - 1},
    ]
    sessions = [{"session_id": str(i)} | fields for i, fields in enumerate(edge_cases)]
    landing.add(WEB_SESSIONS, *sessions, brand="New", date_nk=JUNE)
    scores = dict(
        values(
            jobs.session_conversion_model(spark, landing.dir, lake.root),
            "session_id",
            "probability",
        )
    )
    assert all(0 < score < 1 for score in scores.values())
    assert len(scores) == 4 and scores["0"] == scores["1"]
