from datetime import date, datetime

from pyspark.sql.functions import input_file_name

from tarnhouse.plans.explore import expected_sql, jobs
from tarnhouse.sources import catalog
from tarnhouse.sources.raw import FEED_RECORDS
from tests.comparing import assert_matches_sql, values


def test_reregistering_discovers_new_partitions_and_updates_table_location(
    spark, tmp_path
):
    def write_and_register(source_dir, *days):
        for day in days:
            spark.range(2).write.parquet(
                f"{tmp_path}/{source_dir}/visits.parquet/day={day}"
            )
        inventory_df = jobs.catalog_table_inventory(
            spark, f"{tmp_path}/{source_dir}", spec_path=str(registry_path)
        )
        return values(
            inventory_df, "table_name", "row_count", "column_count", "is_readable"
        )

    registry_path = tmp_path / "catalog.toml"
    registry_path.write_text(
        '[site]\ncomment = "The site"\ntables = { absent = "Lost", visits = "The day\'s visits" }\n'
    )
    assert write_and_register("old place", 1) == [
        ("absent", 0, 0, False),
        ("visits", 2, 2, True),
    ]
    assert write_and_register("old place", 2)[1] == ("visits", 4, 2, True)
    assert spark.catalog.getTable("site.visits").description == "The day's visits"
    assert write_and_register("new place", 2, 3, 4)[1] == ("visits", 6, 2, True)
    input_files_df = spark.table("site.visits").select(input_file_name().alias("file"))
    assert all("new%20place" in path for path in values(input_files_df, "file"))


def test_preview_returns_ordered_strings_with_total_row_count(spark, landing, lake):
    lake.table("odl/dim/numbers").replace(spark.range(30))
    statement = "SELECT id, nullif(repeat('x', id * 8), repeat('x', 232)) AS id FROM odl_numbers ORDER BY 1 DESC"
    preview_df = jobs.adhoc_sql_preview(
        spark, landing.dir, lake.root, statement, max_rows=2
    )
    assert preview_df.collect() == [(1, "29", "NULL", 30), (2, "28", "x" * 200, 30)]
    assert "order_items" in lake.latest_manifest("adhoc_sql")["failed_views"]


def test_statement_without_result_set_returns_empty_preview(spark, tiny_tables):
    preview_df = jobs.adhoc_sql_preview(
        spark, tiny_tables, statement="CREATE OR REPLACE TEMP VIEW tiers AS FROM brands"
    )
    assert preview_df.isEmpty() and spark.table("tiers").count() == 7


def test_failed_statement_reports_error_and_duration(spark, tiny_tables, lake):
    (row,) = jobs.adhoc_sql_preview(
        spark, tiny_tables, lake.root, "SELECT misspelt FROM brands"
    ).collect()
    manifest = lake.latest_manifest("adhoc_sql")
    assert (
        "misspelt" in row.error
        and manifest["error"] == row.error
        and manifest["seconds"] > 0
    )


def test_registration_does_not_overwrite_same_named_table_from_another_owner(
    spark, tmp_path
):
    spark.range(5).write.parquet(f"{tmp_path}/theirs")
    spark.range(2).write.parquet(f"{tmp_path}/visits.parquet")
    spark.sql("CREATE SCHEMA shared")
    spark.sql(f"CREATE TABLE shared.visits USING parquet LOCATION '{tmp_path}/theirs'")
    registry_path = tmp_path / "catalog.toml"
    registry_path.write_text('[shared]\ncomment = ""\ntables = { visits = "" }\n')
    jobs.catalog_table_inventory(spark, str(tmp_path), spec_path=str(registry_path))
    assert spark.table("shared.visits").count() == 5


def test_catalog_and_location_scan_read_only_current_snapshot(spark, lake):
    def make_df(number, day):
        return spark.sql(f"SELECT {number} AS number, DATE '2026-06-0{day}' AS day")

    def register_and_read():
        return values(
            spark.table(catalog.register_lake_table(table, "default", "numbers")),
            "number",
        )

    table = lake.table("odl/numbers", "day")
    table.append(make_df(0, 1).limit(0))
    assert register_and_read() == []
    table.append(make_df(1, 1).union(make_df(2, 2)))
    assert register_and_read() == [1, 2]
    table.replace_partitions(make_df(3, 2), [date(2026, 6, 2)])
    assert register_and_read() == register_and_read() == [1, 3]
    assert values(
        jobs.transactional_table_scan(spark, "nowhere", location=table.path), "number"
    ) == [1, 3]


def test_incremental_gold_catalog_build_matches_full_build(
    spark, landing, tiny_tables, lake
):
    landing.copy(tiny_tables)
    jobs.gold_catalog_build(spark, landing.dir, lake.root)
    sighting = {
        "record_id": 10**9,
        "feed": "bird_sightings",
        "payload": '{"sciName": "Avis nova", "locName": "Tarn"}',
    }
    landing.add(FEED_RECORDS, sighting, ingested_at=datetime(2026, 6, 30))
    table_sizes_df = jobs.gold_catalog_build(spark, landing.dir, lake.root)
    assert_matches_sql(table_sizes_df, expected_sql.GOLD_CATALOG_BUILD, landing.dir)

    statuses = lake.latest_manifest("gold_catalog_build")["models"]
    assert (statuses["bird_intelligence"], statuses["trade_flow"]) == (
        "built",
        "up to date",
    )
    totals = spark.sql(
        "SELECT sum(hotspot_count), sum(cc_photo_count) FROM nw_birds.adl_bird_intelligence"
    ).first()
    assert totals == tuple(
        spark.table(f"nw_birds.adl_bird_{name}").count()
        for name in ("hotspots", "photo_links")
    )
