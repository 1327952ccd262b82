import csv
import json
import os
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from tarnhouse.plans.opendata.bronze import ENVELOPE_SCHEMA, JsonBronzeTable
from tarnhouse.plans.opendata.ingest import companies, forecasts, landscapes, places
from tarnhouse.plans.opendata.jobs import bronze as jobs
from tarnhouse.plans.opendata.jobs.silver import fact_weather_observation
from tarnhouse.plans.opendata.silver import BRONZE_SOURCES
from tarnhouse.plans.run import Run
from tarnhouse.sources.csv_files import read_csv
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.raw import FEED_RECORDS, WEATHER_RESPONSES
from tests.comparing import assert_same_rows, values

JSON_SOURCES = [
    source for source in BRONZE_SOURCES if isinstance(source, JsonBronzeTable)
]


def get_manifest_fields(lake, source, *fields):
    return tuple(lake.latest_manifest(source)[field] for field in fields)


@pytest.mark.parametrize("source", JSON_SOURCES, ids=lambda source: source.name)
def test_json_sources_round_trip(spark, tiny_tables, lake, source):
    run = Run(spark, tiny_tables, lake.root)
    expected_df = run.compute(source)
    assert_same_rows(
        run.publish(source).select(expected_df.columns).collect(), expected_df.collect()
    )
    stored_df = source.table(lake).read()
    assert stored_df.columns == ["ingest_date", "json"]
    assert all("/ingest_date=" in path for path in stored_df.inputFiles())


def test_retry_is_idempotent_and_reports_empty_load(spark, landing, lake):
    first_file = landing.add_feed(
        "postcodes", {"postcode": "M1 1AA"}, {"postcode": "M1 1AA"}, "[]", None
    )
    jobs.postcode_ingest(spark, landing.dir, lake.root)
    assert get_manifest_fields(
        lake, "postcodes", "status", "total_records", "unreadable_postcodes"
    ) == ("OK", 2, 2)

    jobs.postcode_ingest(spark, landing.dir, lake.root)
    assert get_manifest_fields(lake, "postcodes", "status", "total_records") == (
        "EMPTY",
        0,
    )

    landing.add_file(FEED_RECORDS, pq.read_table(first_file))
    landing.add_feed("postcodes", {"postcode": "M2 2BB"})
    jobs.postcode_ingest(spark, landing.dir, lake.root)
    assert values(places.postcodes.read(lake), "postcode") == [
        "M1 1AA",
        "M1 1AA",
        "M2 2BB",
    ]


def test_incremental_load_reads_only_new_files_unless_one_is_backdated(
    spark, landing, lake
):
    def load(backdated=False):
        path = landing.add_feed("bird_sightings", {"speciesCode": "rob"}, None)
        if backdated:
            os.utime(path, (1, 1))
        jobs.bird_sighting_ingest(spark, landing.dir, lake.root)
        return get_manifest_fields(
            lake, "bird_sightings", "total_records", "unreadable_bird_sightings"
        )

    assert [load(), load(), load(backdated=True), load()] == [
        (1, 1),
        (1, 1),
        (1, 3),
        (1, 1),
    ]


def test_typed_table_ingests_each_record_once_and_counts_only_new_records(
    spark, landing, lake
):
    photos = [
        {"license_code": "cc0", "url": "square/square.jpg"},
        {"license_code": "CC-BY"},
        None,
    ]
    for _ in range(2):
        landing.add_feed("bird_observations", {"id": 2**40, "photos": photos})
        stored_df = jobs.bird_observation_ingest(spark, landing.dir, lake.root)
    assert (
        values(stored_df, "photos_count", "cc_photo_urls")
        == [(3, ["medium/medium.jpg"])] * 2
    )
    assert get_manifest_fields(
        lake, "bird_observations", "total_records", "open_photos"
    ) == (1, 1)


def test_empty_input_writes_no_data(spark, landing, lake, tmp_path):
    assert forecasts.weather.read(lake).isEmpty()
    assert jobs.weather_ingest(spark, landing.dir, lake.root).isEmpty()
    assert get_manifest_fields(lake, "weather", "status") == ("EMPTY",)
    assert not list(tmp_path.rglob("part-*"))


def test_hourly_rows_follow_time_array_when_array_lengths_differ(spark, landing):
    hourly = {
        "time": ["2026-06-01T00:00", None],
        "rain": [1.0],
        "snowfall": [1.0, 2.0, 3.0],
    }
    responses = [
        {"response_id": 1, "hourly": hourly},
        {"response_id": 2},
        {"response_id": 3, "hourly": {"time": []}},
    ]
    landing.add(
        WEATHER_RESPONSES,
        *responses,
        feed="weather",
        point_id="p",
        ingested_at=datetime(2026, 6, 1),
    )
    hourly_df = jobs.weather_ingest(spark, landing.dir)
    assert values(hourly_df, "hour_index", "rain", "snowfall", "uv_index") == [
        (0, 1.0, 1.0, None),
        (1, None, 2.0, None),
    ]


def test_weather_fact_parses_flat_and_nested_records_and_counts_malformed_json(
    spark, landing, lake
):
    flat = {"point_id": "p", "hour_text": "2026-06-01T00:00", "rain": 1.0}
    nested = {
        "point_id": "p",
        "hourly_data": [
            {"timestamp": "2026-06-01T01:00", "rain": 2.0},
            {"time": "2026-06-02"},
        ],
    }
    # The last record is intentionally truncated.
    records = [
        (date(2026, 6, 1), payload)
        for payload in (json.dumps(flat), json.dumps(nested), '{"point_id": ')
    ]
    forecasts.weather.table(lake).append(
        create_literal_df(spark, records, ENVELOPE_SCHEMA)
    )

    fact_df = fact_weather_observation(spark, landing.dir, lake.root)
    assert values(fact_df, "observation_date_key", "rain_mm") == [
        (20260601, 1.0),
        (20260601, 2.0),
        (20260602, None),
    ]
    assert get_manifest_fields(
        lake, "fact_weather_observation", "unreadable_weather"
    ) == (1,)


def test_company_register_is_parsed_from_raw_csv(spark, landing, lake, tmp_path):
    # Synthetic companies; one name contains an invalid UTF-8 byte.
    csv_path = tmp_path / "register.csv"
    csv_path.write_bytes(
        b"\xef\xbb\xbfCompanyName, CompanyNumber,RegAddress.PostCode ,SICCode.SicText_2,Unused\r\n"
        b'"SMITH, ""JONES""\nAND CO\\",001,m1 1aa,Retail,x\r\n'
        b"FAR AWAY LTD,002,LS1 1AA,,\r\n"
        b"CAF\xe9 LTD, 003 ,L1 8JQ,,\r\n"
    )
    companies_df = jobs.company_bulk_ingest(
        spark, landing.dir, lake.root, csv_files={date(2026, 6, 1): str(csv_path)}
    )
    assert values(
        companies_df, "line_no", "company_number", "company_name", "sic_codes"
    ) == [
        (1, "001", 'SMITH, "JONES"\nAND CO\\', ["Retail"]),
        (3, "003", "CAF\N{REPLACEMENT CHARACTER} LTD", []),
    ]
    assert get_manifest_fields(
        lake, "companies", "scanned_records", "total_records"
    ) == (3, 2)


def test_large_register_file_is_split_and_preserves_line_numbers(spark, tmp_path):
    # Synthetic companies; every name contains an invalid UTF-8 byte.
    csv_path = tmp_path / "register.csv"
    lines = [
        b'"CAF\xe9, ""%s""",%d' % (b"X" * 900, number) for number in range(1, 10_001)
    ]
    csv_path.write_bytes(
        b"\n".join([b"\xef\xbb\xbfCompanyName, CompanyNumber", *lines])
    )
    assert len(read_csv(spark, str(csv_path), {}).inputFiles()) > 1

    register_df = companies.read_register_files(
        spark, {date(2026, 6, 1): str(csv_path)}
    )
    assert values(register_df, "line_no", "company_number") == [
        (number, str(number)) for number in range(1, 10_001)
    ]
    assert register_df.select(
        F.hex(substring("company_name", 4, 1))
    ).distinct().collect() == [("EFBFBD",)]


def test_multiline_records_spanning_blocks_are_read_intact_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", '","', "line\n" * 40]
    rows = [
        tuple(f"<{''.join(rng.choices(tokens, k=3))}>" for _ in "xy")
        for _ in range(300)
    ]
    with open(tmp_path / "1.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("x", "y"), ("long\n" * 3000, '5" disk'), *rows])
    (tmp_path / "2.csv").write_text('Y ,x\n5" disk,stray quote\n\nlast,"never\nclosed')

    small_block_session = spark.newSession()
    small_block_session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    small_block_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    records_df = read_csv(
        small_block_session, str(tmp_path), {"x": ["x"], "y": ["y", "Y"]}
    )
    expected = [
        ("long\n" * 3000, '5" disk'),
        *rows,
        ("stray quote", '5" disk'),
        ("never\nclosed", "last"),
    ]
    assert [
        record[1:] for record in values(records_df, "line_no", "x", "y")
    ] == expected
    assert len(records_df.inputFiles()) > 10


def test_snapshot_parts_are_stored_once_with_unique_line_numbers(
    spark, landing, lake, tmp_path
):
    def write_part(name):
        # Synthetic companies.
        lines = [f"{name}{number},M1 1AA" for number in range(100)]
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["CompanyNumber,RegAddress.PostCode", *lines])
        )
        return str(tmp_path / f"{name}.csv")

    may, june = date(2026, 5, 1), date(2026, 6, 1)
    jobs.company_bulk_ingest(
        spark,
        landing.dir,
        lake.root,
        csv_files={may: write_part("a"), june: write_part("a")},
    )
    df = jobs.company_bulk_ingest(
        spark,
        landing.dir,
        lake.root,
        csv_files={may: write_part("b"), june: write_part("a")},
    )
    assert values(df, "line_no") == list(range(1, 301))
    assert get_manifest_fields(lake, "companies", "breakdown", "licence") == (
        {"nw": 100, "total": 200},
        "OGL v3.0",
    )


def test_aircraft_register_is_parsed_from_csvs_with_different_headers(
    spark, landing, lake, tmp_path
):
    # Synthetic aircraft.
    (tmp_path / "a.csv").write_text(
        "Registration,Manufacturer,Year of Manufacture\nG-AAAA,Learjet,2000\nG-BBBB,Piper,"
    )
    (tmp_path / "b.csv").write_text("registration,Aircraft Type\nG-CCCC,HondaJet")
    csv_files = {date(2026, 6, 1): f"{tmp_path}/*.csv"}
    for _ in range(2):
        jets_df = jobs.jet_register_ingest(
            spark, landing.dir, lake.root, csv_files=csv_files
        )
    assert values(jets_df, "registration", "age_years") == [
        ("G-AAAA", 26),
        ("G-CCCC", None),
    ]


def test_bronze_preserves_undeclared_fields_and_invalid_values(spark, landing, lake):
    postcode = {"postcode": "M1 1AA", "ccg": "new field"}
    airport = {
        "ident": "A",
        "iso_country": "GB",
        "latitude_deg": "north",
        "home_link": "x",
    }
    landing.add_feed("postcodes", postcode)
    landing.add_feed("airports", airport)
    run = Run(spark, landing.dir, lake.root)
    payloads = [
        json.loads(run.publish(source).first().payload)
        for source in (places.postcodes, places.airports)
    ]
    assert payloads == [postcode, airport]
    assert get_manifest_fields(lake, "airports", "breakdown") == (
        {"airports": 1, "runways": 0, "frequencies": 0},
    )


def test_late_arriving_same_day_designation_enriches_its_site(spark, landing, lake):
    landing.add_feed("sites", {"name": "Moss & Mere"})
    jobs.landscape_ingest(spark, landing.dir, lake.root)
    designations = [
        {"attributes": {"SSSI_NAME": name, "STATUS": "Notified"}}
        for name in (" MOSS & MERE", "Crag", " ")
    ]
    landing.add_feed("designations", *designations)
    jobs.landscape_ingest(spark, landing.dir, lake.root)

    assert values(
        landscapes.landscapes.read(lake), "habitat_id", "origin", "ne_status"
    ) == [
        ("crag", "official", "Notified"),
        ("moss_and_mere", "curated", "Notified"),
    ]
    assert get_manifest_fields(lake, "landscapes", "enriched_sites") == (1,)


def test_truncated_null_and_mistyped_states_keep_their_index(spark, landing):
    landing.add_feed(
        "air_states",
        {"states": [["abc", " X1 "], None, ["def", None, "", 0, 0, "east", 53.5]]},
    )
    positions_df = jobs.air_traffic_ingest(spark, landing.dir)
    assert values(
        positions_df,
        "state_index",
        "icao24",
        "callsign",
        "longitude",
        "latitude",
        "snapshot_time",
    ) == [
        (0, "abc", "X1", None, None, 0),
        (1, None, "", None, None, 0),
        (2, "def", "", None, 53.5, 0),
    ]
