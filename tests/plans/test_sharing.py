"""Test that a build reads each source once for all tables. Data is synthetic; files are corrupted to detect rereads."""

from datetime import date, datetime

import pytest

from tarnhouse.plans.opendata.bronze import ENVELOPE_SCHEMA, BronzeTable
from tarnhouse.plans.opendata.ingest import birds, companies, forecasts
from tarnhouse.plans.opendata.jobs.silver import lakehouse_build
from tarnhouse.plans.opendata.silver import TABLES, SilverTable
from tarnhouse.plans.run import Run
from tarnhouse.plans.sharing import CachingRun
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.raw import COMPANY_REGISTER, WEATHER_RESPONSES
from tests.comparing import values
from tests.landing import corrupt_files


def add_companies(landing, *company_numbers, month=6):
    rows = [
        {"line_no": 100 * month + i, "company_number": number}
        for i, number in enumerate(company_numbers)
    ]
    return landing.add(
        COMPANY_REGISTER, *rows, postcode="M1 1AA", snapshot_date=date(2026, month, 1)
    )


def patch_post_write_hook(monkeypatch, table_cls, hook):
    original_write = table_cls.write

    def write_with_hook(model, df, lake, **metadata):
        snapshot = original_write(model, df, lake, **metadata)
        hook(model, lake)
        return snapshot

    monkeypatch.setattr(table_cls, "write", write_with_hook)


def test_facts_and_bridges_reuse_source_cached_for_dimension(
    spark, landing, monkeypatch
):
    hours = {"time": ["2026-06-01T12:00", "2026-06-01T13:00", "junk", None]}
    responses = [
        {"response_id": i, "hourly": hourly}
        for i, hourly in enumerate([hours, hours, None])
    ]
    landing.add(
        WEATHER_RESPONSES,
        *responses,
        feed="weather",
        point_id="p",
        ingested_at=datetime(2026, 6, 2)
    )
    add_companies(landing, "1", "1", "2", "", None)
    source_by_dimension = {
        "dim_weather_station": forecasts.weather,
        "dim_company_scd2": companies.companies,
    }

    def corrupt_source(model, lake):
        if model.name in source_by_dimension:
            corrupt_files(
                source_by_dimension[model.name].table(lake).read().inputFiles()
            )

    patch_post_write_hook(monkeypatch, SilverTable, corrupt_source)
    built_tables_df = lakehouse_build(spark, landing.dir).filter(
        "status = 'OK' AND table_name != 'dim_date'"
    )
    assert dict(values(built_tables_df, "table_name", "record_count")) == {
        "dim_company_scd2": 2,
        "dim_weather_station": 1,
        "fact_company_filing": 2,
        "fact_weather_observation": 2,
        "map_company_to_postcode": 2,
    }


def test_shared_source_reports_malformed_json_per_consumer_and_is_unpersisted_on_exit(
    spark, landing, lake
):
    add_companies(landing, "1", "1")
    source = companies.companies
    consumers = [TABLES["fact_company_filing"], TABLES["map_company_to_postcode"]]
    with CachingRun(spark, landing.dir, lake.root, shared=[source]) as run:
        run.store(source)
        malformed_records = [
            (date(2026, 6, 1), payload) for payload in ("{broken", "", None)
        ]
        source.table(lake).append(
            create_literal_df(spark, malformed_records, ENVELOPE_SCHEMA)
        )
        for consumer in consumers:
            assert values(run.publish(consumer), "company_number") == ["1"]
            assert lake.latest_manifest(consumer.name)["unreadable_companies"] == 3
        cached_df = run.rows(source)
        assert cached_df.storageLevel.useDisk and not cached_df.storageLevel.useMemory
    assert not cached_df.storageLevel.useDisk


def test_merge_reads_shared_source_incrementally(spark, landing, lake):
    def run_merge():
        with CachingRun(
            spark, landing.dir, lake.root, shared=[companies.companies]
        ) as run:
            return values(run.publish(TABLES["dim_company_scd2"]), "company_number")

    add_companies(landing, "1", month=5)
    assert run_merge() == ["1"]
    corrupt_files(companies.companies.table(lake).read().inputFiles())
    add_companies(landing, "2")
    assert run_merge() == ["1", "2"]


@pytest.mark.parametrize(
    ("numbers", "kept"), [(["1", "1", "", None], 2), ([None], 0), ([], 0)]
)
def test_register_row_counts_are_collected_during_load(
    spark, landing, lake, monkeypatch, numbers, kept
):
    landing_file = add_companies(landing, *numbers)
    patch_post_write_hook(
        monkeypatch, BronzeTable, lambda *_: corrupt_files([landing_file])
    )
    Run(spark, landing.dir, lake.root).store(companies.companies)
    assert lake.latest_manifest("companies")["breakdown"] == {
        "nw": kept,
        "total": len(numbers),
    }


def test_load_metrics_are_collected_without_rereading_output(
    spark, landing, lake, monkeypatch
):
    photos = [{"license_code": code} for code in ("cc0", "cc-by", None)]
    landing.add_feed("bird_observations", {"id": 1, "photos": photos}, {"id": 1}, None)
    patch_post_write_hook(
        monkeypatch,
        BronzeTable,
        lambda model, lake: corrupt_files(model.read(lake).inputFiles()),
    )
    Run(spark, landing.dir, lake.root).store(birds.bird_observations)
    assert lake.latest_manifest("bird_observations")["open_photos"] == 2
