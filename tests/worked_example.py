"""A synthetic landing zone dataset, small enough to calculate every expected result by hand."""

from datetime import UTC, date, datetime
from decimal import Decimal

from tarnhouse.sources import raw
from tests.landing import LandingZone

APRIL = date(2026, 4, 1)
MAY = date(2026, 5, 1)
JUNE = date(2026, 6, 1)


def land_worked_example(landing: LandingZone) -> None:
    """Populate an empty landing zone with the sample data for each domain."""
    for land in (
        _land_retail,
        _land_marketing,
        _places,
        _land_forecasts,
        _land_aviation,
        _land_nature,
        _land_platform,
    ):
        land(landing)


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _land_retail(landing: LandingZone) -> None:
    landing.add(
        raw.BRANDS, {"brand": "Acme", "source_system": "inhouse", "brand_tier": "Mid"}
    )
    order_columns = "order_id customer_id order_timestamp total_amount discount_amount shipping_cost item_count"
    landing.add_history(
        raw.ORDER_HISTORY,
        *_make_rows(order_columns, ("1", "ann", "2026-05-01", 999, None, None, 9))
    )
    day2_orders = [
        ("1", "ann", "2026-05-01", 60, 10, 20, 2),
        ("2", "twin", "2026-05-04", 41, None, None, 1),
    ]
    landing.add_history(
        raw.ORDER_HISTORY,
        *_make_rows(order_columns, *day2_orders, day2_orders[1]),
        {"customer_id": "ghost"},
        day=2
    )

    customers = [
        ("ann", "a@x.example", "2021-01-01", "yes"),
        ("twin", "a@x.example", "2020-01-01", "yes"),
    ]
    customers += [
        ("bo", "b@x.example", "junk", "maybe"),
        ("cy", "c@x.example", "2022-03-04T05:06", "0"),
    ]
    landing.add_history(
        raw.CUSTOMER_HISTORY,
        *_make_rows("customer_id email signup_date is_subscribed", *customers)
    )

    products = [
        ("hat", 30, 10, 40, "t"),
        ("hat", 20, 10, 40, "t"),
        ("cap", 8, 9, None, "junk"),
    ]
    landing.add_history(
        raw.PRODUCT_HISTORY,
        *_make_rows("product_id current_price cost_price rrp is_active", *products)
    )


def _land_marketing(landing: LandingZone) -> None:
    common_fields = {"brand": "Acme", "date_nk": JUNE, "ingest_date": JUNE}
    ad_reports = _make_rows(
        "platform ad_id spend impressions ad_clicks conversions conversions_value",
        ("TikTok Ads", "a-b-c-1", 10, 1000, 10, Decimal("0.5"), None),
        ("TikTok Ads", "a-b-c-1", 30, 2000, 20, Decimal("1.5"), None),
        ("Google Ads", "g", 20, 400, 8, Decimal("1.4"), 50),
    )
    landing.add(
        raw.AD_REPORTS,
        *ad_reports,
        {"platform": "Meta Ads", "spend": 80, "date_nk": APRIL},
        **common_fields
    )

    email_columns = (
        "campaign_id list_size delivered clicked unsubscribed bounced converted revenue"
    )
    landing.add(
        raw.EMAIL_SENDS,
        *_make_rows(email_columns, ("e", 300, 200, 12, 1, 100, 3, 100)),
        **common_fields
    )
    post_columns = """post_id creator_followers cost reach impressions total_engagement link_clicks conversions
        revenue_attributed"""
    landing.add(
        raw.CREATOR_POSTS,
        *_make_rows(post_columns, ("p", 600, 40, 500, 600, 30, 10, 0, 90)),
        **common_fields
    )

    web_sessions = _make_rows(
        "session_id user_pseudo_id utm_source add_to_carts checkouts transactions revenue",
        ("s1", "u", "google", 2, 1, 1, 250),
        ("s1", "u", "google", 1, None, 0, None),
        ("s2", "u", "Google", 0, 0, 0, 0),
    )
    landing.add(raw.WEB_SESSIONS, *web_sessions, utm_medium="cpc", **common_fields)


def _places(landing: LandingZone) -> None:
    postcodes = [
        ("M1 1AA", 53.0, -2.0, "England"),
        ("L1 1AA", 55.0, -2.0, "England"),
        ("M1 2BB", 0, 0, "Wales"),
    ]
    landing.add_feed(
        "postcodes", *_make_rows("postcode latitude longitude country", *postcodes)
    )
    landing.add_feed("outcodes", {"outcode": "M1"}, subject="M1")
    company_rows = _make_rows(
        "line_no snapshot_date company_number company_name postcode company_status incorporation_date sic_text_2",
        (1, MAY, "1", "Kite Air Ltd", "L1 1AA", "Active", "01/07/2016", "Flying"),
        (2, MAY, "2", "Bakery", "M1 9ZZ", "Active", "31/02/2020", "Flying"),
        (3, MAY, "3", "Far Away", "LS1 1AA", "Active", None, "Mining"),
        (4, JUNE, "1", "Kite Air Ltd", "m1 1aa", "Dormant", "01/07/2016", "Resting"),
    )
    landing.add(raw.COMPANY_REGISTER, *company_rows)


def _land_forecasts(landing: LandingZone) -> None:
    hours = ["2026-06-01T00:00", "2026-06-01T01:00"]
    weather = {
        "time": hours,
        "temperature_2m": [10.0, 99.0],
        "rain": [1.0, 1.0],
        "weather_code": [7, 9],
    }
    revised_weather = {
        "time": hours[1:],
        "temperature_2m": [13.0],
        "rain": [0.5],
        "weather_code": [3],
    }
    wind = {
        "time": hours,
        "wind_speed_80m": [10.0, 0.0],
        "wind_direction_80m": [350.0, 30.0],
    }
    responses = [
        (1, "weather", "Hill Bay", weather),
        (2, "weather", "Airport", revised_weather),
        (3, "wind", None, wind),
    ]
    common_fields = {
        "point_id": "p",
        "latitude": 54.5,
        "longitude": -2.0,
        "ingested_at": datetime(2026, 6, 2),
    }
    landing.add(
        raw.WEATHER_RESPONSES,
        *_make_rows("response_id feed point_label hourly", *responses),
        **common_fields
    )


def _land_aviation(landing: LandingZone) -> None:
    airports = [
        ("EGCC", "GB", "52", "-2", "yes"),
        ("LOST", "GB", "53", "west", "no"),
        ("LFPG", "FR", "49", "2", "yes"),
    ]
    landing.add_feed(
        "airports",
        *_make_rows(
            "ident iso_country latitude_deg longitude_deg scheduled_service", *airports
        )
    )
    landing.add_feed(
        "runways", *_make_rows("id airport_ident", ("1", "EGCC"), ("2", "EGCC"))
    )
    aircraft = [
        ("G-OLD", "Learjet", "2011", "Kite Air"),
        ("G-NEW", "Embraer", "2012", "Kite"),
    ]
    aircraft_rows = _make_rows(
        "registration manufacturer year_of_manufacture registered_owner", *aircraft
    )
    landing.add_feed("aircraft_register", *aircraft_rows)
    for day, latitude, altitude in [
        (MAY, 53.0, 50.0),
        (JUNE, 54.0, 70.0),
        (JUNE, 0.0, 100.0),
    ]:
        state_vector = [
            "abc",
            "gold ",
            None,
            0,
            0,
            -2.0,
            latitude,
            None,
            None,
            None,
            None,
            None,
            None,
            altitude,
        ]
        epoch_seconds = int(
            datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp()
        )
        landing.add_feed(
            "air_states", {"time": epoch_seconds, "states": [state_vector, [""]]}
        )


def _land_nature(landing: LandingZone) -> None:
    sites = [
        ("Moss", "Bog", 2.5, 53.25, -2.0, " ROBIN,robin, Wrens"),
        ("Mere", "Bog", 4.0, None, None, None),
    ]
    landing.add_feed(
        "sites", *_make_rows("name biome area_hectares lat lon key_species", *sites)
    )
    sightings = [("rob", "Robin", "Avis una", "2026-05-30")] * 2 + [
        ("wre", "Wren", "Avis dua", "junk")
    ]
    landing.add_feed(
        "bird_sightings", *_make_rows("speciesCode comName sciName obsDt", *sightings)
    )
    photos = [{"license_code": "cc0", "url": "open"}, {"url": "closed"}]
    observation = {
        "id": 1,
        "taxon": {"name": "Avis una"},
        "observed_on": "2026-05-31",
        "photos": photos,
    }
    landing.add_feed("bird_observations", observation, observation)
    pages = {
        page_id: {
            "imageinfo": [{"extmetadata": {"LicenseShortName": {"value": licence}}}]
        }
        for page_id, licence in (("1", "Public Domain"), ("2", "All rights reserved"))
    }
    landing.add_feed("photo_searches", {"query": {"pages": pages}}, subject="Robin")


def _land_platform(landing: LandingZone) -> None:
    sessions = [("w", 1, 1), ("w", 8, 2), ("idle", 0, 5), ("", 1, 1)]
    landing.add_feed(
        "work_sessions",
        *_make_rows("session_id tokens_spent value_generated", *sessions)
    )
    stored_files = [
        ("chains/c/BLOCK-10.json", '{"block_number": 10}'),
        ("chains/c/BLOCK-9.json", "{"),
        ("chains/c/x", ""),
    ]
    landing.add(
        raw.STORED_FILES, *_make_rows("object_key body", *stored_files), volume="store"
    )
