"""Jobs for catalog registration, table discovery and ad hoc queries."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.errors import SPARK_ERRORS, summary
from tarnhouse.plans.build import build, create_missing_table_stubs
from tarnhouse.plans.explore import console, products
from tarnhouse.plans.explore.registry import CatalogEntry, load_catalog_entries
from tarnhouse.plans.opendata.jobs import bronze
from tarnhouse.plans.run import DEFAULT_AS_OF, Run
from tarnhouse.session import run_in_parallel
from tarnhouse.sources import catalog, files, raw
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.tables import Table
from tarnhouse.specs import validate_choice

log = logging.getLogger(__name__)

NEWEST_RECORDS = "SELECT record_id, feed, subject, payload FROM feed_records ORDER BY ingested_at DESC, record_id DESC"


def catalog_table_inventory(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    spec_path: str | None = None,
) -> DataFrame:
    """Register the raw tables as external tables and return their row and column counts, read through the catalog.

    An unreadable table is reported with `is_readable` set to false and does not fail the job.
    """
    lake = Lake(spark, lake_dir)
    entries = load_catalog_entries(source_dir, spec_path)
    for schema, comment in {
        entry.schema: entry.schema_comment for entry in entries
    }.items():
        catalog.create_schema(spark, schema, f"{lake.root}/{schema}", comment)

    def register_and_count(entry: CatalogEntry) -> tuple:
        try:
            df = spark.table(
                catalog.register_table(
                    spark, entry.schema, entry.name, entry.location, entry.comment
                )
            )
            return entry.name, entry.schema, df.count(), len(df.columns), True
        except SPARK_ERRORS as error:
            log.warning(
                "%s.%s cannot be read: %s", entry.schema, entry.name, summary(error)
            )
            return entry.name, entry.schema, 0, 0, False

    schema = "table_name string, schema_name string, row_count bigint, column_count int, is_readable boolean"
    return create_literal_df(
        spark, run_in_parallel(spark, register_and_count, entries), schema
    )


def gold_catalog_build(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    csv_files: dict[date, str] | None = None,
) -> DataFrame:
    """Build the fleet, bird and trade products from bronze to gold, publish them to the catalog and return row counts.

    `csv_files` maps dates to aircraft register downloads, which are ingested first. Other bronze and silver tables are
    also published if they exist in the lake. Rerun the job to resume an interrupted build.
    """
    sources = (
        raw.FEED_RECORDS,
        raw.SPECIES_ASSESSMENTS,
        raw.MERCHANT_PROFILES,
        raw.TRADE_ROUTES,
        raw.ROUTE_DELIVERIES,
    )
    run = Run(
        spark,
        source_dir,
        lake_dir,
        as_of,
        create_missing_table_stubs(spark, source_dir, *sources),
    )
    if csv_files:
        bronze.jet_register_ingest(spark, source_dir, run.lake.root, as_of, csv_files)
    targets = [*products.PRODUCT_TABLES, *products.DETAIL_TABLES]
    stages = [
        [listing.model for listing in targets if listing.layer == layer]
        for layer in ("rdl", "odl", "adl")
    ]
    build(run, "gold_catalog_build", *stages)

    listings = targets + [
        listing for listing in products.LAKE_TABLES if run.is_stored(listing.model)
    ]
    for schema, comment in products.SCHEMA_COMMENTS.items():
        catalog.create_schema(spark, schema, f"{run.lake.root}/{schema}", comment)

    def publish_table(listing: products.CatalogListing) -> tuple | None:
        model = listing.model
        name = catalog.register_lake_table(
            model.table(run.lake), listing.schema, listing.table_name, model.summary
        )
        if listing in products.PRODUCT_TABLES:
            return (
                listing.schema,
                listing.table_name,
                listing.layer,
                spark.table(name).count(),
            )
        return None

    row_counts = filter(None, run_in_parallel(spark, publish_table, listings))
    return create_literal_df(
        spark,
        row_counts,
        "schema_name string, table_name string, layer string, row_count bigint",
    )


def transactional_table_scan(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    name: str = "dim_airport",
    location: str | None = None,
) -> DataFrame:
    """Read the current snapshot of a bronze or silver table, excluding files superseded by overwrites.

    By default, refresh and read the lake table `name`. If `location` is given, read that path instead. It can be a
    table in any lake, or a Delta table if the cluster has the Delta connector.
    """
    if location:
        return _read_location(spark, location)
    models = {listing.model.name: listing.model for listing in products.LAKE_TABLES}
    validate_choice("the table to read", name, models)
    run = Run(spark, source_dir, lake_dir)
    run.ensure_stored(models[name])
    return run.rows(models[name])


def adhoc_sql_preview(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    statement: str = NEWEST_RECORDS,
    views: dict[str, str] | None = None,
    max_rows: int = console.PREVIEW_ROWS,
) -> DataFrame:
    """Run a SQL statement and return its first rows as strings with the total row count, or the error if it fails.

    The statement can reference raw tables, lake tables as `<layer>_<name>`, and additional `views`. `views` maps each
    name to the location of Parquet files, a table in any lake, or a Delta table if the cluster has the Delta connector.
    The manifest records the duration and any views that could not be registered.
    """
    lake = Lake(spark, lake_dir)
    locations = {
        entry.name: entry.location for entry in load_catalog_entries(source_dir)
    } | (views or {})
    readers = {
        name: partial(_read_location, spark, location)
        for name, location in locations.items()
    }
    for folder in lake.table_folders():
        layer, *_, name = folder.split("/")
        readers[f"{layer}_{name}"] = lake.table(folder).read
    failed_views = catalog.register_views(spark, readers)

    result = console.preview_statement(spark, statement, max_rows)
    lake.write_manifest(
        "adhoc_sql",
        statement=statement,
        seconds=result.seconds,
        error=result.error,
        failed_views=failed_views,
    )
    return result.rows


def _read_location(spark: SparkSession, location: str) -> DataFrame:
    if not files.exists(spark, location):
        raise FileNotFoundError(f"there is no data at {location}")
    if (table := Table(spark, files.qualify_path(spark, location))).exists():
        return table.read()
    # Reading a Delta table as plain Parquet would also return overwritten rows.
    return spark.read.load(
        location,
        "delta" if files.exists(spark, f"{location}/_delta_log") else "parquet",
    )
