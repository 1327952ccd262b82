"""Reporting jobs. Stored silver tables are read from the lake, refreshed if stale; others are computed on the fly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.build import create_missing_table_stubs
from tarnhouse.plans.opendata.ingest import birds, forecasts
from tarnhouse.plans.opendata.reports import aviation, economy, nature, weather
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.plans.run import DEFAULT_AS_OF, Run
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.raw import SPECIES_ASSESSMENTS


def weather_daily_rollup(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly weather by station and day, using each measure's declared aggregation."""
    return Run(spark, source_dir, lake_dir).rows(weather.weather_daily_rollup)


def wind_height_profile(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare each point's daily wind speed, direction and power across heights, for siting turbines."""
    return Run(spark, source_dir, lake_dir).rows(weather.wind_height_profile)


def latest_weather_by_postcode(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the 20 latest weather observations with each station's nearest postcode."""
    return Run(spark, source_dir, lake_dir).rows(weather.latest_weather_by_postcode)


def company_geography_rollup(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count postcodes and companies at every level of the geographic hierarchy, down to individual postcodes."""
    return Run(spark, source_dir, lake_dir).rows(economy.company_geography_rollup)


def top_company_sectors(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank the region's top 20 sectors by company count, with the average company age."""
    return Run(spark, source_dir, lake_dir, as_of).rows(economy.top_company_sectors)


def company_register_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """List companies that entered or left the region between snapshots, classified as moved, added or removed."""
    return Run(spark, source_dir).rows(economy.company_register_churn)


def district_coverage(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report data coverage for every possible postal district, to help prioritise further lookups."""
    return Run(spark, source_dir, lake_dir).rows(economy.district_coverage)


def airport_daily_traffic(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Assign every aircraft position to its nearest airport, and report each airport's daily traffic."""
    return Run(spark, source_dir, lake_dir).rows(aviation.airport_daily_traffic)


def flight_weather_conditions(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    time_zone: str = aviation.WEATHER_TIME_ZONE,
) -> DataFrame:
    """Enrich each aircraft position with that hour's weather, and wind at three heights, from the nearest points."""
    run = Run(spark, source_dir, lake_dir)
    weather_inputs = TABLES["dim_weather_station"], TABLES["fact_weather_observation"]
    inputs = (
        aviation.MOVEMENTS,
        *weather_inputs,
        forecasts.wind,
        TABLES["fact_wind_measurement"],
    )
    return aviation.flight_weather_conditions(
        *run_in_parallel(spark, run.rows, inputs), time_zone
    )


def company_fleet_activity(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join movements to regional companies via jets and their owners, and aggregate them per company."""
    return Run(spark, source_dir, lake_dir).rows(aviation.company_fleet_activity)


def flight_daily_rollup(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate positions by aircraft and day, using each measure's declared aggregation."""
    return Run(spark, source_dir, lake_dir).rows(aviation.flight_daily_rollup)


def airport_hierarchy_rollup(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count airports and runways by country, region, municipality and airport."""
    return Run(spark, source_dir, lake_dir).rows(aviation.airport_hierarchy_rollup)


def habitat_hierarchy_rollup(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count protected sites and sum their area by biome, landscape, habitat category and site."""
    return Run(spark, source_dir, lake_dir).rows(nature.habitat_hierarchy_rollup)


def aging_fleet_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish old business jets with their owner, base, movements in the 30 days before `as_of`, and risk score."""
    return Run(spark, source_dir, lake_dir, as_of).publish(aviation.aging_fleet_report)


def bird_intelligence(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish a profile of every bird species: openly licensed photos, hotspots, season and conservation status.

    Also publishes ranked tables of all photos and hotspots per species.
    """
    run = Run(
        spark,
        source_dir,
        lake_dir,
        as_of,
        create_missing_table_stubs(spark, source_dir, SPECIES_ASSESSMENTS),
    )
    # The profile reads both sources several times, so store them in bronze first to avoid reparsing.
    run_in_parallel(
        spark, run.ensure_stored, [birds.bird_sightings, birds.bird_observations]
    )
    run_in_parallel(
        spark, run.ensure_stored, [nature.bird_hotspots, nature.bird_photo_links]
    )
    return run.publish(nature.bird_intelligence)
