"""Physical plan regression tests that guard the optimizations in the most expensive models."""

import re

import pytest

from tarnhouse.plans.audit import chains
from tarnhouse.plans.marketing import marts
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.plans.retail import models as retail
from tarnhouse.plans.run import Run
from tarnhouse.sources.raw import STORED_FILES


@pytest.fixture
def plan_of(spark, tiny_tables, capsys):
    def explain(model):
        Run(spark, tiny_tables).rows(model).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_fact_orders_applies_window_group_limit_before_single_shuffle(plan_of):
    plan_tree = plan_of(retail.fact_orders).partition("\n\n")[0]
    assert plan_tree.count("Exchange") == 1
    assert "WindowGroupLimit" in plan_tree.partition("Exchange")[2]


def test_mart_prunes_unused_columns_keys_and_lookups(plan_of):
    plan = plan_of(marts.mart_funnel_metrics)
    assert "EqualTo(platform,Meta Ads)" in plan
    assert not any(
        unused in plan for unused in ("landing_page", "campaign_name", "md5")
    )


def test_wind_fact_prunes_unused_hourly_arrays(plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(TABLES["fact_wind_measurement"])
    )
    assert "wind_speed_80m" in read_schema and "snowfall" not in read_schema


def test_feed_filter_is_pushed_down_and_json_is_parsed_in_one_operator(plan_of):
    plan = plan_of(TABLES["fact_flight_movement"])
    assert "EqualTo(feed,air_states)" in plan
    assert sum("from_json" in operator for operator in plan.split("\n\n")) == 1


def test_monthly_summary_scans_web_sessions_once(plan_of):
    assert (
        len(
            re.findall(
                "Location: .*web_sessions", plan_of(marts.mart_marketing_summary)
            )
        )
        == 1
    )


def test_ad_platforms_share_one_aggregation(plan_of):
    assert plan_of(marts.paid_media_daily).count("partial_sum(spend") == 1


def test_unskewed_chains_are_ranked_and_linked_in_one_window(
    spark, tiny_tables, capsys
):
    chains.verify_chains(STORED_FILES.read(spark, tiny_tables)).explain()
    assert capsys.readouterr().out.count("row_number()") == 1
