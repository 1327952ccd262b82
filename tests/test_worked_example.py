"""Check job output on the worked example against hand-computed values that use none of the library's constants."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from hashlib import md5

import pytest

from tarnhouse.jobs import JOBS
from tests.comparing import assert_same_rows
from tests.landing import LandingZone
from tests.worked_example import APRIL, JUNE, MAY, land_worked_example


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


# Maps each job to the columns to select (with an optional WHERE filter) and the expected rows.
CASES = {
    "customer_versions": (
        "customer_id, registration_date, is_marketing_opted_in WHERE email > 'b'",
        [("bo", None, None), ("cy", date(2022, 3, 4), False)],
    ),
    "product_versions": (
        "row_version, version_count, record_hash WHERE product_id = 'hat'",
        [
            (1, 2, key("hat|||||30.00|10.00|40.00|||t|||")),
            (2, 2, key("hat|||||20.00|10.00|40.00|||t|||")),
        ],
    ),
    "dim_products": (
        "product_sk, discount_pct, margin, margin_pct, is_active",
        [
            (key("hat|Acme"), 25.0, 20, 66.7, True),
            (key("cap|Acme"), 0.0, -1, -12.5, None),
        ],
    ),
    "mart_revenue_by_brand": (
        "brand_tier, total_orders, unique_customers, gross_revenue, net_revenue, avg_order_value, discount_rate_pct",
        [("Mid", 2, 3, 101, 91, 50.5, 12.5)],
    ),
    "mart_customer_segments": (
        "customer_count, opted_in_count, opt_in_rate_pct, earliest_registration",
        [(3, 1, 33.3, date(2021, 1, 1))],
    ),
    "mart_product_performance": (
        "sku_count, avg_selling_price, avg_rrp, avg_margin_pct, avg_discount_pct, active_skus, inactive_skus",
        [(2, 19.0, 40.0, 27.1, 12.5, 1, 0)],
    ),
    "history_duplicate_keys": (
        "natural_key, row_count, is_conflict",
        [("2", 2, False), ("hat", 2, True)],
    ),
    "history_load_diagnostics": (
        "version_count, records, history_rows, null_key_rows, brand_days_behind WHERE dataset = 'orders'",
        [(1, 1, 1, 1, 33), (2, 2, 4, 0, 33)],
    ),
    "date_gap_report": (
        "model, gap_start, missing_days, days_covered",
        [
            ("fact_orders", date(2026, 5, 2), 2, 2),
            ("ad_reports", date(2026, 4, 2), 60, 2),
        ],
    ),
    "orphan_orders": (
        "customer_id, cause, orphan_revenue",
        [("twin", "merged_by_email", 41), ("ghost", "never_loaded", None)],
    ),
    "fact_tiktok_ads": (
        "tiktok_ad_sk, conversions",
        [(key("a-b-c-1|2026-06-01|Acme"), count) for count in (1, 2)],
    ),
    "fact_email_engagement": (
        "email_engagement_sk, delivery_rate",
        [(key("e|2026-06-01|Acme"), 66.67)],
    ),
    "fact_influencer_performance": (
        "cost_per_engagement, cost_per_click, cost_per_conversion, roi",
        [(1.3333, 4.0, None, 2.25)],
    ),
    "mart_channel_performance": (
        "channel_type, spend, clicks, conversions, sessions, cpm, roas WHERE month = 6",
        [
            ("Paid Social", 40, 30, 3, 0, 13.33, 0.0),
            ("Paid Search", 20, 8, 1, 0, 50.0, 2.5),
            ("Owned", 0, 12, 3, 0, 0.0, None),
            ("Earned", 40, 10, 0, 0, 66.67, 2.25),
            ("All Traffic", 0, 0, 1, 3, None, None),
        ],
    ),
    "mart_campaign_performance": (
        "channel, ctr, conversion_rate, cost_per_conversion",
        [
            ("TikTok Ads", 1.0, 10.0, 13.33),
            ("Google Ads", 2.0, 12.5, 20.0),
            ("Meta Ads", None, None, None),
        ],
    ),
    "mart_funnel_metrics": (
        "f3_sessions, click_to_session_rate, session_to_cart_rate, cart_to_checkout_rate, overall_conversion_rate",
        [
            (2, 25.0, 150.0, 33.33, 0.25),
            (0, 0.0, None, None, 0.0),
            (0, None, None, None, None),
        ],
    ),
    "mart_marketing_summary": (
        "month_start, total_sessions, unique_visitors, tiktok_mix_pct, blended_roas, site_conversion_rate, "
        "spend_mom_growth_pct, revenue_mom_growth_pct",
        [
            (APRIL, 0, 0, 0.0, 0.0, None, None, None),
            (JUNE, 2, 1, 40.0, 2.5, 50.0, 25.0, None),
        ],
    ),
    "mart_email_performance": (
        "unsubscribe_rate, bounce_rate, avg_order_value, revenue_per_click",
        [(0.5, 33.3333, 33.33, 8.33)],
    ),
    "mart_influencer_roi": (
        "follower_engagement_rate, revenue_per_1k_reach, link_click_rate",
        [(5.0, 180.0, 1.67)],
    ),
    "mart_test_report": (
        "model, test, failures WHERE status <> 'pass'",
        [
            ("mart_marketing_spend_daily", "no_gaps", 60),
            ("mart_daily_sales", "no_gaps", 2),
        ],
    ),
    "ad_restatement_report": (
        "platform, restated_lines, settled_spend, overcounted_spend",
        [("TikTok Ads", 1, 30, 10), ("Google Ads", 0, 20, 0), ("Meta Ads", 0, 80, 0)],
    ),
    "wind_ingest": ("hour_index, wind_power_density_80m", [(0, 612.5), (1, None)]),
    "airport_ingest": (
        "airport_ident, latitude_deg, in_nw_england, is_key_nw WHERE record_type = 'airport'",
        [("EGCC", 52.0, False, True), ("LOST", None, False, False)],
    ),
    "bird_photo_ingest": (
        "page_id, species_name, license, artist",
        [("1", "Robin", "Public Domain", "unknown")],
    ),
    "dim_weather_station": (
        "station_sk, label, station_type",
        [(1, "Hill Bay", "coastal")],
    ),
    "fact_flight_movement": (
        "snapshot_date_key, callsign, altitude_m",
        [(20260501, "gold", 50.0), (20260601, "gold", 100.0)],
    ),
    "fact_company_filing": (
        "company_number, filing_date_key, sic_primary",
        [("1", 20160701, "Resting"), ("2", None, "Flying")],
    ),
    "map_company_to_postcode": (
        "company_number, registered_postcode",
        [("1", "L1 1AA"), ("2", "M1 9ZZ")],
    ),
    "map_airport_to_location": (
        "icao_code, nearest_postcode, distance_km",
        [("EGCC", "M1 1AA", 111.19)],
    ),
    "map_station_to_location": (
        "point_id, nearest_postcode, distance_km",
        [("p", "L1 1AA", 55.6)],
    ),
    "map_habitat_to_location": (
        "habitat_id, nearest_postcode, distance_km",
        [("moss", "M1 1AA", 27.8)],
    ),
    "map_species_to_habitat": (
        "species_code, habitat_id",
        [("rob", "moss"), ("wre", "general_nw")],
    ),
    "map_owner_to_company": (
        "registered_owner, company_name, match_confidence",
        [("Kite Air", "KITE AIR LTD", 0.667)],
    ),
    "species_unified": (
        "species_code, total_sightings, total_photos, cc_photos_available, last_observed",
        [("rob", 1, 2, 1, date(2026, 5, 31)), ("wre", 1, 0, 0, None)],
    ),
    "fleet_enriched": (
        "registration, is_old_jet, last_seen_lat, flight_count",
        [("G-OLD", True, 53.0, 2), ("G-NEW", False, None, 0)],
    ),
    "aging_fleet_report": (
        "registration, age_years, flight_count_30d",
        [("G-OLD", 15, 1)],
    ),
    "company_fleet_activity": (
        "company_number, jets, old_jets, movements, least_confidence",
        [("1", 1, 1, 2, 0.667)],
    ),
    "flight_daily_rollup": (
        "snapshot_date, movements, altitude_m, on_ground",
        [(MAY, 1, 50.0, 0), (JUNE, 1, 100.0, 0)],
    ),
    "weather_daily_rollup": (
        "hours, temperature_2m_c, rain_mm, weather_code, uv_index",
        [(2, 11.5, 1.5, 3, None)],
    ),
    "wind_height_profile": (
        "height_m, hours, avg_speed_ms, avg_power_density_wm2, mean_direction_deg",
        [
            (10, 0, None, None, None),
            (80, 2, 5.0, 612.5, 10.0),
            (120, 0, None, None, None),
        ],
    ),
    "latest_weather_by_postcode": (
        "row_no, temperature_2m_c, distance_km",
        [(1, 13.0, 55.6), (2, 10.0, 55.6)],
    ),
    "company_geography_rollup": (
        "country_name, postcodes, companies, active_companies WHERE depth < 2",
        [(None, 3, 1, 0), ("England", 2, 1, 0), ("Wales", 1, 0, 0)],
    ),
    "top_company_sectors": (
        "sic_primary, sector_rank, company_count, avg_age",
        [("Flying", 1, 2, 10.0)],
    ),
    "district_coverage": (
        "outcode, district_lookups, postcodes, companies, unplaced_companies WHERE outcode IN ('M1', 'L1', 'CW99')",
        [("M1", 1, 2, 2, 1), ("L1", 0, 1, 0, 0), ("CW99", 0, 0, 0, 0)],
    ),
    "airport_hierarchy_rollup": (
        "iso_country, airports, scheduled_airports, runways WHERE depth = 1",
        [("GB", 2, 1, 2)],
    ),
    "habitat_hierarchy_rollup": (
        "biome_name, sites, hectares WHERE depth = 1",
        [("Bog", 2, 6.5)],
    ),
    "lake_test_report": (
        "column_name, failures WHERE status <> 'pass'",
        [("filing_date_key", 1), ("registered_postcode", 2)],
    ),
    "latest_chain_blocks": (
        "recency, total_blocks, block_number",
        [(1, 2, None), (2, 2, 10)],
    ),
    "work_session_analytics": (
        "session_id, efficiency_ratio",
        [("w", 0.25), ("idle", None)],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Yield a future for each selected case's rows. On tables this small, jobs run faster concurrently."""

    def run_case(job: str) -> list:
        columns, _, condition = CASES[job][0].partition(" WHERE ")
        return (
            JOBS[job](spark, landing.dir)
            .filter(condition or "true")
            .select(columns.split(", "))
            .collect()
        )

    landing = LandingZone(tmp_path_factory.mktemp("worked"))
    land_worked_example(landing)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_case, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_results(answers, job):
    assert_same_rows(answers[job].result(), CASES[job][1])
