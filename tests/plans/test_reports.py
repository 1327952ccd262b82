"""Tests for the lake's reports, with hand-computed expected results. All names are synthetic."""

from datetime import UTC, date, datetime

import pytest

from tarnhouse.plans.opendata.jobs import gold, silver
from tarnhouse.plans.opendata.reports import nature
from tarnhouse.sources.raw import (
    COMPANY_REGISTER,
    SPECIES_ASSESSMENTS,
    WEATHER_RESPONSES,
)
from tests.comparing import values

KM_PER_DEGREE = 111.19492664


def add_companies(landing, month, *companies):
    rows = [
        {
            "line_no": month * 100 + i,
            "company_number": company_number,
            "postcode": postcode,
            "company_name": name,
        }
        for i, (company_number, postcode, name) in enumerate(companies)
    ]
    landing.add(COMPANY_REGISTER, *rows, snapshot_date=date(2026, month, 1))


def add_air_states_snapshot(landing, timestamp, *states):
    state_vectors = [
        [icao24, callsign, "", 0, 0, -2.0, latitude]
        for icao24, callsign, latitude in states
    ]
    landing.add_feed(
        "air_states",
        {
            "time": int(timestamp.replace(tzinfo=UTC).timestamp()),
            "states": state_vectors,
        },
    )


def test_churn_distinguishes_relocated_from_added_and_removed_companies(spark, landing):
    add_companies(
        landing,
        1,
        ("stays", "M1 1AA", "S"),
        ("roams", "L1 1AA", "First"),
        ("roams", "L2 2BB", "Last"),
    )
    add_companies(
        landing,
        2,
        ("stays", "LS1 1AA", "S"),
        (" stays", "m2 2BB", "S"),
        ("roams", None, "Away"),
    )
    add_companies(
        landing,
        4,
        ("roams", "M9 9ZZ", "Back"),
        ("young", "M1 1AA", "Y"),
        ("", "M1 1AA", "No number"),
    )
    churn = values(
        gold.company_register_churn(spark, landing.dir),
        "previous_snapshot_date",
        "change",
        "company_name",
    )
    assert [(previous_date.month, *rest) for previous_date, *rest in churn] == [
        (1, "moved_out", "Last"),
        (2, "added", "Y"),
        (2, "moved_in", "Back"),
        (2, "removed", "S"),
    ]


def test_movement_joins_to_airport_and_point_in_time_company_version(spark, landing):
    airport = {"iso_country": "GB", "latitude_deg": "53", "longitude_deg": "-2"}
    landing.add_feed(
        "airports", airport | {"ident": "ZFIRST"}, airport | {"ident": "ASECOND"}
    )
    jet = {"Manufacturer": "Learjet", "Registered Owner": "Kite Air Ltd"}
    landing.add_feed(
        "aircraft_register",
        jet | {"Registration": "GA-BCD"},
        jet | {"Registration": "G-ABCD"},
    )
    add_companies(landing, 3, ("1", "M1 1AA", "KITE AIR LTD"))
    add_companies(landing, 5, ("1", "M2 2BB", "KITE AIR LTD"))
    add_air_states_snapshot(landing, datetime(2026, 2, 1), ("a", "gabcd ", 54.0))
    add_air_states_snapshot(
        landing, datetime(2026, 4, 30), ("b", "GABCD", 0.0), ("c", "", 53.0)
    )
    links = silver.map_movement_links(spark, landing.dir).orderBy("icao24").collect()
    assert [link[3:] for link in links] == [
        ("ZFIRST", pytest.approx(KM_PER_DEGREE), "G-ABCD", "1", "exact", None),
        (None, None, "G-ABCD", "1", "exact", date(2026, 3, 1)),
        ("ZFIRST", 0, None, None, None, None),
    ]


def test_flight_weather_uses_local_hour_at_nearest_station_or_is_null(spark, landing):
    def make_response(response_id, point_id, latitude, *hours):
        hourly = {
            "time": list(hours),
            "temperature_2m": [10.0 * response_id + i for i in range(len(hours))],
        }
        return {
            "response_id": response_id,
            "point_id": point_id,
            "latitude": latitude,
            "hourly": hourly,
        }

    near = make_response(1, "near", 53.0, "2026-06-01T12:00", "2026-06-01T13:00")
    far = make_response(2, "far", 57.0, "2026-01-01T12:00")
    landing.add(
        WEATHER_RESPONSES,
        near,
        far,
        feed="weather",
        longitude=-2.0,
        ingested_at=datetime(2026, 6, 2),
    )
    add_air_states_snapshot(
        landing,
        datetime(2026, 6, 1, 12, 59),
        ("summer", "", 54.0),
        ("nowhere", "", None),
    )
    add_air_states_snapshot(landing, datetime(2026, 1, 1, 12, 59), ("winter", "", 54.0))
    flights_df = gold.flight_weather_conditions(spark, landing.dir)
    assert values(
        flights_df,
        "icao24",
        "local_hour",
        "station_point_id",
        "temperature_2m_c",
        "wind_point_id",
    ) == [
        ("summer", datetime(2026, 6, 1, 13), "near", 11.0, None),
        ("winter", datetime(2026, 1, 1, 12), "near", None, None),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_and_colocated_flights_appear_once_each_without_extra_join(
    spark, landing, capsys
):
    hourly = {"time": ["2026-01-01T12:00"], "wind_speed_80m": [7.0]}
    points = [
        ("b", 53.0),
        ("a", 53.0),
        ("a", 54.0),
        (None, 54.0),
        ("", 54.0),
        ("unplaced", None),
    ]
    responses = [
        {"response_id": i, "point_id": point_id, "latitude": lat}
        for i, (point_id, lat) in enumerate(points)
    ]
    common_fields = {
        "feed": "wind",
        "longitude": -2.0,
        "hourly": hourly,
        "ingested_at": datetime(2026, 1, 2),
    }
    landing.add(WEATHER_RESPONSES, *responses, **common_fields)
    states = [
        ("x", "", 54.0),
        ("x", "", 54.0),
        ("y", "", 54.0),
        (None, "", 54.0),
        ("zero", "", 0.0),
    ]
    add_air_states_snapshot(landing, datetime(2026, 1, 1, 12, 30), *states)
    flights_df = gold.flight_weather_conditions(spark, landing.dir)
    flights_df.explain()
    assert (
        capsys.readouterr().out.count("SortMergeJoin [knownfloatingpointnormalized")
        == 1
    )
    assert values(
        flights_df,
        "icao24",
        "station_point_id",
        "wind_point_id",
        "wind_distance_km",
        "wind_speed_80m_ms",
    ) == [(icao24, None, "a", pytest.approx(KM_PER_DEGREE), 7.0) for icao24 in "xy"]


def test_species_profile_includes_all_hotspots_and_photos_and_latest_assessment(
    spark, landing, lake
):
    sightings = [(loc, "2026-06-01") for loc in "abcde"] + [
        ("e", "2026-06-02"),
        ("a", "2026-06-01"),
    ]
    landing.add_feed(
        "bird_sightings",
        *[
            {"sciName": "Avis una", "locName": loc, "obsDt": day}
            for loc, day in sightings
        ],
    )
    photos = [{"license_code": "cc0", "url": f"photo {i}"} for i in range(7)]
    landing.add_feed(
        "bird_observations", {"id": 1, "taxon": {"name": "Avis una"}, "photos": photos}
    )
    assessments = [
        ("Green", 2020),
        ("Amber", 2024),
        ("Red", 2024),
        (None, 2025),
        ("Green", 2027),
    ]
    rows = [
        {
            "assessment_id": i,
            "conservation_status": status,
            "assessed_on": date(year, 1, 1),
        }
        for i, (status, year) in enumerate(assessments)
    ]
    landing.add(SPECIES_ASSESSMENTS, *rows, scientific_name=" AVIS UNA")
    profiles_df = gold.bird_intelligence(spark, landing.dir, lake.root)
    columns = (
        "cc_photo_count",
        "hotspot_count",
        "top_hotspot",
        "seasonality_index",
        "conservation_status",
    )
    assert values(profiles_df, *columns) == [(7, 5, "e", 1.0, "Red")]
    assert values(nature.bird_hotspots.read(lake), "rank", "location_name") == list(
        enumerate("eabcd", 1)
    )
    assert values(nature.bird_photo_links.read(lake), "rank") == list(range(1, 8))
