"""Test that rerunning a job after new data arrives gives the same result as a full build in an empty lake."""

from datetime import date

from tarnhouse.plans.marketing import jobs as marketing
from tarnhouse.plans.opendata.jobs import bronze, silver
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.plans.retail import jobs as retail
from tarnhouse.sources.raw import AD_REPORTS, ORDER_HISTORY
from tests.comparing import values


def test_mart_refreshes_upstream_fact_only_when_stale(spark, landing, lake):
    landing.add_history(ORDER_HISTORY, {"order_id": "1"})
    retail.fact_orders(spark, landing.dir, lake.root)
    landing.add_history(ORDER_HISTORY, {"order_id": "2"})
    for _ in range(2):
        assert values(
            retail.mart_daily_sales(spark, landing.dir, lake.root), "order_count"
        ) == [2]
    assert lake.table("odl/fact_orders").snapshot().number == 2


def test_new_ad_rows_resolve_new_campaign_surrogate_key(spark, landing, lake):
    common_fields = {
        "platform": "Meta Ads",
        "brand": "Acme",
        "date_nk": date(2026, 6, 1),
    }
    landing.add(AD_REPORTS, {"campaign_id": "old"}, **common_fields)
    marketing.dim_campaigns(spark, landing.dir, lake.root)
    landing.add(AD_REPORTS, {"campaign_id": "new"}, **common_fields)
    assert None not in values(
        marketing.fact_meta_insights(spark, landing.dir, lake.root), "campaign_sk"
    )


def test_new_data_refreshes_bronze_and_dimension_preserving_business_date(
    spark, landing, lake
):
    landing.add_feed("postcodes", {"postcode": "M1 1AA"})
    bronze.postcode_ingest(spark, landing.dir, lake.root)
    silver.dim_location(spark, landing.dir, lake.root, as_of=date(2030, 1, 1))
    landing.add_feed("postcodes", {"postcode": "L1 1AA"})
    bridge_df = silver.map_postcode_to_location(spark, landing.dir, lake.root)
    assert values(bridge_df, "location_sk", "postcode") == [
        (1, "M1 1AA"),
        (2, "L1 1AA"),
    ]
    assert (
        values(TABLES["dim_location"].read(lake), "valid_from")
        == [date(2030, 1, 1)] * 2
    )
