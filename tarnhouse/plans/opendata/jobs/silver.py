"""Jobs that build silver tables. Each returns the stored table; an empty result keeps the old one and reports EMPTY."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.build import build, create_missing_table_stubs
from tarnhouse.plans.opendata.reports import aviation, nature
from tarnhouse.plans.opendata.silver import (
    BRONZE_SOURCES,
    SHARED_SOURCES,
    TABLES,
    SilverTable,
    load_silver_tables,
)
from tarnhouse.plans.quality import store_test_results
from tarnhouse.plans.run import DEFAULT_AS_OF, Run
from tarnhouse.plans.sharing import CachingRun
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.raw import COMPANY_REGISTER, FEED_RECORDS, WEATHER_RESPONSES
from tarnhouse.specs import validate_choice


def lakehouse_build(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    spec_path: str | None = None,
) -> DataFrame:
    """Ingest all sources into bronze, build the declared dimensions, then facts and bridges, and return row counts.

    Only tables downstream of new data are rebuilt, so rerunning an interrupted build resumes it. A source with no
    landed data is treated as empty.
    """
    stubs = create_missing_table_stubs(
        spark, source_dir, FEED_RECORDS, WEATHER_RESPONSES, COMPANY_REGISTER
    )
    tables = list(load_silver_tables(spec_path).values())
    dimensions = [table for table in tables if table.spec.table_type == "dim"]
    facts_and_bridges = [table for table in tables if table not in dimensions]
    with CachingRun(
        spark, source_dir, lake_dir, as_of, stubs, shared=SHARED_SOURCES
    ) as run:
        build(run, "lakehouse_build", BRONZE_SOURCES, dimensions, facts_and_bridges)

    def summarise_table(table: SilverTable) -> tuple:
        snapshot = table.table(run.lake).snapshot()
        folder = table.folder if snapshot.rows_written else None
        return (
            table.name,
            table.spec.table_type,
            snapshot.rows_written,
            snapshot.status,
            folder,
        )

    schema = "table_name string, table_type string, record_count bigint, status string, folder string"
    return create_literal_df(spark, map(summarise_table, tables), schema)


def lake_test_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    spec_path: str | None = None,
) -> DataFrame:
    """Check each fact table's grain, count rows with no matching dimension row, and write results to `quality/lake`."""
    tables = load_silver_tables(spec_path)
    checks = [
        check
        for table in tables.values()
        if table.spec.table_type == "fact"
        for check in table.spec.checks
    ]
    return store_test_results(Run(spark, source_dir, lake_dir), checks, tables, "lake")


def spec_driven_dimension(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    spec_path: str | None = None,
    name: str = "dim_runway",
) -> DataFrame:
    """Build the table `name` solely from its entry in a spec file. Defaults to the packaged runway dimension."""
    tables = load_silver_tables(spec_path, "runways.toml")
    validate_choice("the table to build", name, tables)
    run = Run(spark, source_dir, lake_dir)
    for table in tables.values():
        if table in tables[name].upstream():
            run.ensure_stored(table)
    return run.publish(tables[name])


def dim_location(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the location dimension from each postcode's earliest record, with surrogate keys in first-seen order."""
    return Run(spark, source_dir, lake_dir, as_of).publish(TABLES["dim_location"])


def dim_weather_station(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the weather station dimension from each station's earliest record, classifying it by its label."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["dim_weather_station"])


def dim_airport(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the airport dimension from the latest records, with each airport's runway count and longest runway."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["dim_airport"])


def dim_habitat(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert protected site loads into the habitat dimension; newer values overwrite older ones (SCD Type 1)."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["dim_habitat"])


def dim_species_scd2(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge sighting loads into the SCD Type 2 species dimension, adding a version for each name change."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["dim_species_scd2"])


def dim_company_scd2(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge register snapshots into the SCD Type 2 company dimension, adding a version for each change."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["dim_company_scd2"])


def fact_weather_observation(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the weather fact table: one row per station and hour, using the latest load where loads overlap."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["fact_weather_observation"])


def fact_wind_measurement(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the wind fact table: one row per point and hour for all heights, using the latest overlapping load."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["fact_wind_measurement"])


def fact_flight_movement(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the flight fact table: one row per aircraft and snapshot, deduplicating redelivered snapshots."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["fact_flight_movement"])


def fact_company_filing(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the filing fact table: one registration per regional company, from its latest register row."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["fact_company_filing"])


def map_postcode_to_location(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from each postcode to its `dim_location` key, storing that dimension first if needed."""
    run = Run(spark, source_dir, lake_dir)
    run.ensure_stored(TABLES["dim_location"])
    return run.publish(TABLES["map_postcode_to_location"])


def map_company_to_postcode(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from each regional company to the postcode at which it was first listed."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["map_company_to_postcode"])


def map_airport_to_location(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from each airport to its nearest postcode, with no distance limit."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["map_airport_to_location"])


def map_station_to_location(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from each weather station to its nearest postcode, with no distance limit."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["map_station_to_location"])


def map_habitat_to_location(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from each protected site to the postcode nearest to its centre."""
    return Run(spark, source_dir, lake_dir).publish(nature.map_habitat_to_location)


def map_species_to_habitat(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from each sighted species to the sites that list it, falling back to a default habitat."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["map_species_to_habitat"])


def map_owner_to_company(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from jet owners to companies by exact name match or substring match in either direction."""
    return Run(spark, source_dir, lake_dir).publish(TABLES["map_owner_to_company"])


def map_movement_links(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge from every aircraft position to its nearest airport and to the company that operates the jet."""
    return Run(spark, source_dir, lake_dir).publish(aviation.map_movement_links)


def species_unified(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bird species table, combining attributes from sightings and photo observations."""
    return Run(spark, source_dir, lake_dir).publish(nature.species_unified)


def fleet_enriched(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the table of registered jets, with each jet's movement count and last known position."""
    return Run(spark, source_dir, lake_dir).publish(aviation.fleet_enriched)
