import shutil
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tarnhouse.plans.opendata import expected_sql
from tarnhouse.plans.opendata.ingest import birds
from tarnhouse.plans.opendata.jobs import gold
from tarnhouse.plans.opendata.jobs import silver as jobs
from tarnhouse.plans.opendata.reports.expected_sql import AIRPORT_DAILY_TRAFFIC
from tarnhouse.plans.opendata.silver import TABLES, load_silver_tables
from tarnhouse.plans.run import Run
from tarnhouse.sources.raw import COMPANY_REGISTER, WEATHER_RESPONSES
from tarnhouse.specs import SpecError
from tests.comparing import assert_matches_sql, values
from tests.landing import LandingZone, corrupt_files

SENSOR_CONFIG_TOML = """
[dim.dim_sensor]
feed = "sensors"
key = ["sensor_id"]
history = "overwrite"
surrogate_key = "sensor_sk"
columns = { sensor_id = { type = "string", from = "id" }, price = "decimal(6,2)", fitted = "date", note = "string" }
"""


def test_incremental_build_only_rebuilds_affected_tables(
    spark, landing, tiny_tables, lake
):
    landing.copy(tiny_tables)
    jobs.lakehouse_build(spark, landing.dir, lake.root)
    landing.add_feed(
        "airports",
        {
            "ident": "NEW",
            "iso_country": "GB",
            "latitude_deg": "53",
            "longitude_deg": "-2",
        },
    )
    summary = jobs.lakehouse_build(spark, landing.dir, lake.root)

    outcomes = lake.latest_manifest("lakehouse_build")["models"]
    assert {name for name in TABLES if outcomes[name] == "built"} == {
        "dim_airport",
        "map_airport_to_location",
    }
    assert_matches_sql(summary, expected_sql.LAKEHOUSE_BUILD, landing.dir)
    for name in TABLES.keys() - {"dim_date"}:
        assert_matches_sql(
            TABLES[name].read(lake), getattr(expected_sql, name.upper()), landing.dir
        )
    assert_matches_sql(
        gold.airport_daily_traffic(spark, "nowhere", lake.root),
        AIRPORT_DAILY_TRAFFIC,
        landing.dir,
    )


def test_missing_sources_are_treated_as_empty(spark, tiny_tables, tmp_path):
    shutil.copy(WEATHER_RESPONSES.path(tiny_tables), tmp_path)
    summary = {
        row.table_name: row
        for row in jobs.lakehouse_build(spark, str(tmp_path)).collect()
    }
    assert summary["dim_location"][2:] == (0, "EMPTY", None)
    assert summary["map_station_to_location"][3:] == (
        "OK",
        "odl/map/map_station_to_location",
    )


def test_empty_input_preserves_existing_table(spark, landing, tiny_tables, lake):
    initial_count = jobs.dim_location(spark, tiny_tables, lake.root).count()
    assert jobs.dim_location(spark, landing.dir, lake.root).count() == initial_count > 0
    assert lake.latest_manifest("dim_location")["status"] == "EMPTY"


def test_incremental_scd2_merge_matches_full_load_with_stable_keys(
    spark, small_tables, lake, tmp_path
):
    register = pq.read_table(COMPANY_REGISTER.path(small_tables))
    snapshots = sorted(set(register["snapshot_date"].to_pylist()))
    known_keys = set()
    for index, snapshot in enumerate([*snapshots, snapshots[-1], snapshots[0]]):
        landing_zone = LandingZone(tmp_path / f"load {index}")
        landing_zone.add_file(
            COMPANY_REGISTER, register.filter(pc.field("snapshot_date") == snapshot)
        )
        merged_df = jobs.dim_company_scd2(spark, landing_zone.dir, lake.root)
        keys = set(values(merged_df, "company_number", "valid_from", "company_sk"))
        assert keys >= known_keys
        known_keys = keys

    assert values(merged_df, "company_sk") == list(range(1, len(known_keys) + 1))
    full_load_sql = (
        f"SELECT * EXCLUDE (company_sk) FROM ({expected_sql.DIM_COMPANY_SCD2})"
    )
    assert_matches_sql(merged_df.drop("company_sk"), full_load_sql, small_tables)


def test_late_arriving_load_adds_history_and_preserves_current_version(
    spark, lake, tmp_path
):
    for day, name in [(1, "Robin"), (20, "Robin "), (10, "Redbreast")]:
        landing_zone = LandingZone(tmp_path / f"load {day}")
        landing_zone.add_feed(
            "bird_sightings", {"speciesCode": "rob", "comName": name}, day=day
        )
        versions_df = jobs.dim_species_scd2(spark, landing_zone.dir, lake.root)
    assert values(versions_df, "valid_from", "common_name", "is_current") == [
        (date(2026, 6, 1), "Robin", False),
        (date(2026, 6, 10), "Redbreast", False),
        (date(2026, 6, 20), "Robin", True),
    ]


def test_late_arriving_loads_preserve_surrogate_keys_and_read_only_new_files(
    spark, landing, lake
):
    def add_sightings(*loads):
        for day, name in loads:
            landing.add_feed(
                "bird_sightings", {"speciesCode": "rob", "comName": name}, day=day
            )

    def run_merge():
        versions = jobs.dim_species_scd2(spark, landing.dir, lake.root).collect()
        return sorted(
            (row.valid_from.day, row.common_name, row.species_sk) for row in versions
        )

    add_sightings((10, "A"), (15, "A"), (18, "A"), (25, "B"))
    assert run_merge() == [(10, "A", 1), (25, "B", 2)]
    merged_files = birds.bird_sightings.read(lake).inputFiles()
    add_sightings((5, "A"), (12, "C"), (20, "B"))
    Run(spark, landing.dir, lake.root).store(birds.bird_sightings)
    corrupt_files(merged_files)
    assert run_merge() == [(5, "A", 1), (12, "C", 3), (15, "A", 4), (20, "B", 2)]


def test_habitat_upsert_replaces_whole_rows_ignores_stale_loads_and_never_deletes(
    spark, lake, tmp_path
):
    sites_by_day = {
        10: [{"name": "Moss", "biome": "Bog"}, {"name": "Tarn", "biome": "Water"}],
        20: [{"name": "Moss"}, {"name": "Crag", "biome": "Rock"}],
        5: [{"name": "Tarn", "biome": "Ice"}],
    }
    for day, sites in sites_by_day.items():
        landing_zone = LandingZone(tmp_path / f"load {day}")
        landing_zone.add_feed("sites", *sites, day=day)
        habitats_df = jobs.dim_habitat(spark, landing_zone.dir, lake.root)
    expected = [(1, "moss", None), (2, "tarn", "Water"), (3, "crag", "Rock")]
    assert values(habitats_df, "habitat_sk", "habitat_id", "biome_name") == expected


def test_runways_are_deduplicated_and_ties_resolve_to_first_record(spark, landing):
    landing.add_feed(
        "airports",
        {"ident": "B", "iso_country": "GB"},
        {"ident": "A", "iso_country": "GB"},
    )
    landing.add_feed(
        "airports", {"ident": "B", "iso_country": "GB", "elevation_ft": "high"}, day=2
    )
    specs = [("1", "900", "grass"), ("2", "900", "asphalt"), ("3", "n/a", "water")]
    for day in (1, 2):
        runways = [
            {"id": n, "airport_ident": "A", "length_ft": feet, "surface": surface}
            for n, feet, surface in specs
        ]
        landing.add_feed("runways", *runways, day=day)
    airports_df = jobs.dim_airport(spark, landing.dir)
    assert values(
        airports_df,
        "airport_sk",
        "icao_code",
        "elevation_ft",
        "num_runways",
        "runway_surface",
    ) == [
        (1, "B", None, 0, ""),
        (2, "A", 0, 3, "grass"),
    ]


def test_timestamp_in_dst_gap_is_preserved(spark, landing):
    response = {
        "response_id": 1,
        "hourly": {"time": ["2026-03-08T02:00", "2026-03-08T03:00"]},
    }
    landing.add(
        WEATHER_RESPONSES,
        response,
        feed="wind",
        point_id="",
        ingested_at=datetime(2026, 3, 8),
    )
    timestamps = values(
        jobs.fact_wind_measurement(spark, landing.dir), "measurement_timestamp"
    )
    assert timestamps == [datetime(2026, 3, 8, 2), datetime(2026, 3, 8, 3)]


def test_dim_date_matches_python_datetime(spark, landing):
    days = Run(spark, landing.dir).rows(TABLES["dim_date"]).collect()
    assert len(days) == 1095 and sum(day.is_bank_holiday for day in days) == 24
    for day in days:
        assert (day.week_of_year, day.day_of_week_num) == day.full_date.isocalendar()[
            1:
        ]
        formatted = (
            f"{day.date_key} {day.day_of_week} {day.month_name} {day.day_of_year:03d}"
        )
        assert formatted == f"{day.full_date:%Y%m%d %A %B %j}"


@pytest.mark.parametrize(
    ("history", "notes"),
    [
        ("keep_first", ["new"]),
        ("overwrite", [""]),
        ("merge", [""]),
        ("versioned", ["", "new"]),
    ],
)
def test_builds_dimension_from_config_only(spark, landing, tmp_path, history, notes):
    spec = tmp_path / "sensors.toml"
    spec.write_text(SENSOR_CONFIG_TOML.replace("overwrite", history))
    landing.add_feed(
        "sensors",
        {"id": "s", "price": "9.5", "fitted": "junk", "note": "new"},
        {"id": ""},
    )
    landing.add_feed("sensors", {"id": "s", "price": "9.50"}, day=2)
    sensors_df = jobs.spec_driven_dimension(
        spark, landing.dir, spec_path=str(spec), name="dim_sensor"
    )
    assert values(sensors_df, "note", "price", "fitted") == [
        (note, 9.5, None) for note in notes
    ]


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ('key = ["sensor_id"]', "", "lacks key"),
        ('key = ["sensor_id"]', 'key = ["id"]', "'id'"),
        ('"overwrite"', '"type 7"', "history"),
        ('"date"', '"day"', "dim_sensor.fitted"),
        ('feed = "sensors"', "", "reads or feed"),
        ('feed = "sensors"', 'reads = ["sensors"]', "an input of dim_sensor"),
        ("surrogate_key", "surrogate", "unknown fields: surrogate"),
        ("[dim.", "[cube.", "table type"),
    ],
)
def test_invalid_table_config_raises_descriptive_error(
    tmp_path, right, wrong, complaint
):
    spec = tmp_path / "sensors.toml"
    spec.write_text(SENSOR_CONFIG_TOML.replace(right, wrong))
    with pytest.raises(SpecError, match=complaint):
        load_silver_tables(str(spec))
