"""Ingestion jobs. Each appends newly landed records to its bronze table, writes a manifest, and returns the table.

Retries are idempotent. A load with no new rows writes no data and reports EMPTY.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.opendata.bronze import JsonBronzeTable
from tarnhouse.plans.opendata.ingest import (
    aircraft,
    birds,
    companies,
    forecasts,
    landscapes,
    places,
)
from tarnhouse.plans.run import DEFAULT_AS_OF, Run
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import COMPANY_REGISTER, FEED_RECORDS


def _ingest_json_source(run: Run, source: JsonBronzeTable) -> DataFrame:
    """Write a JSON source to bronze and return the full table, selecting the columns that its ingestion writes."""
    return run.publish(source).select(run.compute(source).columns)


def _format_bronze_output(df: DataFrame, *key_cols: str) -> DataFrame:
    """Move the key columns first and drop the internal ordering column `ingested_at`."""
    return df.select(
        *key_cols,
        *[name for name in df.columns if name not in (*key_cols, "ingested_at")]
    )


def weather_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest weather responses as one record per point and hour, including overlapping and invalid records."""
    return _format_bronze_output(
        _ingest_json_source(Run(spark, source_dir, lake_dir), forecasts.weather),
        "response_id",
        "hour_index",
    )


def wind_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest wind responses as one record per point and hour, with the wind power density at 80 m."""
    return _format_bronze_output(
        _ingest_json_source(Run(spark, source_dir, lake_dir), forecasts.wind),
        "response_id",
        "hour_index",
    )


def postcode_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest postcode and district lookups as one source. Bronze keeps every field; the main ones are returned."""
    records_df = _ingest_json_source(Run(spark, source_dir, lake_dir), places.postcodes)
    location_cols = [
        "outcode",
        "prefix",
        "postcode",
        "latitude",
        "longitude",
        "admin_district",
        "admin_districts",
    ]
    return records_df.select("record_id", "record_type", "ingest_date", *location_cols)


def airport_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest airports, runways and frequencies as one source. Bronze keeps every field; the main ones are returned."""
    records_df = _ingest_json_source(Run(spark, source_dir, lake_dir), places.airports)
    airport_cols = [
        "airport_ident",
        "latitude_deg",
        "longitude_deg",
        "in_nw_england",
        "is_key_nw",
    ]
    return records_df.select(
        "record_id", "record_type", "ingest_date", *airport_cols, *places.SHARED_COLUMNS
    )


def company_bulk_ingest(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    csv_files: dict[date, str] | None = None,
) -> DataFrame:
    """Ingest regional companies from the national register, or from its published `csv_files` keyed by snapshot date.

    A snapshot may span several files and runs, so line numbering continues from the highest stored `line_no`.
    """
    source_overrides = {}
    if csv_files:
        max_line_no = (
            companies.companies.read(Lake(spark, lake_dir))
            .agg(F.max("line_no"))
            .first()[0]
            if lake_dir
            else 0
        )
        source_overrides[COMPANY_REGISTER] = companies.read_register_files(
            spark, csv_files, max_line_no or 0
        )
    run = Run(spark, source_dir, lake_dir, as_of, source_overrides)
    return _format_bronze_output(
        _ingest_json_source(run, companies.companies), "line_no"
    ).drop("line_id")


def landscape_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest curated protected sites with their official status, plus official sites with no curated match."""
    sites_df = _ingest_json_source(
        Run(spark, source_dir, lake_dir), landscapes.landscapes
    )
    category_cols = [
        "designation",
        "biome",
        "landscape_type",
        "landscape_code",
        "habitat_category",
        "habitat_cat_code",
    ]
    site_cols = [
        "area_hectares",
        "lat",
        "lon",
        "in_nw_bbox",
        "public_access",
        "key_species",
    ]
    return sites_df.select(
        "ingest_date",
        "name",
        "origin",
        "habitat_id",
        *category_cols,
        *site_cols,
        "ne_status",
        "ne_hectares"
    )


def jet_register_ingest(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    csv_files: dict[date, str] | None = None,
) -> DataFrame:
    """Ingest business jets from the aircraft register feed, or from `csv_files` keyed by date, and flag old jets."""
    source_overrides = (
        {FEED_RECORDS: aircraft.read_register_files(spark, csv_files)}
        if csv_files
        else {}
    )
    return _format_bronze_output(
        Run(spark, source_dir, lake_dir, as_of, source_overrides).publish(
            aircraft.registered_jets
        ),
        "record_id",
    )


def air_traffic_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest airspace snapshots as typed positions. Bronze also keeps heading, vertical rate and geometric altitude."""
    positions_df = _format_bronze_output(
        Run(spark, source_dir, lake_dir).publish(aircraft.air_traffic),
        "record_id",
        "state_index",
    )
    return positions_df.drop("heading_deg", "vertical_rate_ms", "geo_altitude_m")


def bird_sighting_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the region's bird sightings with their county."""
    return _format_bronze_output(
        Run(spark, source_dir, lake_dir).publish(birds.bird_sightings), "record_id"
    )


def bird_observation_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest bird observations and openly licensed photos. Bronze also keeps each photo's licence and attribution."""
    observations_df = Run(spark, source_dir, lake_dir).publish(birds.bird_observations)
    return _format_bronze_output(observations_df, "record_id").drop("cc_photos_json")


def bird_photo_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest openly licensed photos from species search results."""
    return _format_bronze_output(
        Run(spark, source_dir, lake_dir).publish(birds.bird_photos),
        "record_id",
        "page_id",
    )
