"""Staging transforms that silver specs reference under `prepare`, for logic beyond selecting and casting columns."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    min_by,
    split,
    struct,
    transform,
    upper,
    when,
)

from tarnhouse.functions.dates import OPEN_END_DATE, date_key, date_literal
from tarnhouse.functions.parsing import (
    from_epoch_seconds,
    is_non_empty,
    parse_day_first_date,
    parse_time,
    parse_whole_number,
    parse_whole_number_or_zero,
    trimmed,
)
from tarnhouse.functions.rules import contains_any, first_match
from tarnhouse.operators.containment import match_closest_names
from tarnhouse.operators.nearest import POSITION_COLUMNS, nearest_join
from tarnhouse.operators.ranking import (
    earliest_per_key,
    first_per_key,
    latest,
    latest_values,
)
from tarnhouse.plans.model import Transform
from tarnhouse.plans.opendata import region
from tarnhouse.plans.opendata.ingest.companies import FILE_ORDER
from tarnhouse.sources.feeds import ARRIVAL_ORDER

# Label keywords for each weather station type. The first matching type is used; the default is 'urban'.
STATION_TYPES = {
    "aviation": ("airport", "aerodrome"),
    "coastal": ("coastal", "bay"),
    "elevated": ("hill", "orme"),
}

# An owner matches a company if one name contains the other and the shorter-to-longer length ratio exceeds this.
MIN_NAME_MATCH_RATIO = Fraction(3, 5)

PREPARE_STEPS: dict[str, Transform] = {}


def step(function: Transform) -> Transform:
    """Register a function as a prepare step that spec files can reference by name."""
    PREPARE_STEPS[function.__name__] = function
    return function


def _add_time_columns(rows: DataFrame, timestamp: Column) -> DataFrame:
    day = col("time").cast("date")
    return rows.withColumn("time", timestamp).withColumns(
        {"day": day, "day_key": date_key(day)}
    )


@step
def valid_from_run_date(rows: DataFrame, as_of: date) -> DataFrame:
    """Add SCD Type 2 columns that mark each row as the current and only version, valid from the run date."""
    return rows.withColumns(
        {
            "valid_from": date_literal(as_of),
            "valid_to": date_literal(OPEN_END_DATE),
            "is_current": lit(True),
        }
    )


@step
def weather_stations(hours: DataFrame) -> DataFrame:
    """Return one station row per response with hourly data, deriving `station_type` from its label."""
    rules = [
        (contains_any("point_label", keywords), station_type)
        for station_type, keywords in STATION_TYPES.items()
    ]
    return hours.filter(col("hour_index") == 0).withColumn(
        "station_type", first_match(rules, "urban")
    )


@step
def timed_hours(hours: DataFrame) -> DataFrame:
    """Add local `time`, `day` and `day_key` to hourly forecasts. All three are null if the timestamp is malformed."""
    return _add_time_columns(hours, parse_time("hour_text"))


@step
def timed_positions(states: DataFrame) -> DataFrame:
    """Add UTC `time`, `day` and `day_key` to states with an `icao24`, filling null altitudes from `geo_altitude_m`."""
    valid_states = states.filter(is_non_empty("icao24")).withColumn(
        "altitude_m", coalesce("altitude_m", "geo_altitude_m")
    )
    return _add_time_columns(valid_states, from_epoch_seconds("snapshot_time"))


@step
def airports_with_runways(records: DataFrame) -> DataFrame:
    """Return each airport's latest record with its first-seen arrival order, runway count and longest runway."""
    # Every load repeats all runways, so deduplicate them before counting.
    runways = latest(
        records.filter((col("record_type") == "runway") & is_non_empty("id")),
        ["id"],
        ARRIVAL_ORDER,
    )
    length = parse_whole_number("length_ft")
    longest_first = when(length > 0, struct(-length, *ARRIVAL_ORDER))
    runway_stats = runways.groupBy("airport_ident").agg(
        count("*").alias("num_runways"),
        F.max(when(length > 0, length)).alias("longest_runway_ft"),
        min_by("surface", longest_first).alias("runway_surface"),
    )

    airports = latest_values(
        records.filter(col("record_type") == "airport"),
        ["airport_ident"],
        ARRIVAL_ORDER,
    )
    return airports.join(runway_stats, "airport_ident", "left").withColumns(
        {
            "elevation_ft": parse_whole_number_or_zero("elevation_ft"),
            "scheduled_service": col("scheduled_service") == "yes",
        }
    )


@step
def habitat_states(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by habitat ID and load. If names map to the same ID, prefer curated sites to official ones."""
    return first_per_key(
        sites,
        ["habitat_id", "ingest_date"],
        [desc(col("origin") == "curated"), asc("name")],
    )


@step
def species_names(sightings: DataFrame) -> DataFrame:
    """Trim species names so that whitespace differences are not treated as name changes."""
    return sightings.withColumns(
        {name: trimmed(name) for name in ("common_name", "scientific_name")}
    )


@step
def company_profiles(companies: DataFrame) -> DataFrame:
    """Join each company's SIC codes into a comma-separated string and parse its incorporation date."""
    return companies.withColumns(
        {
            "sic_codes": array_join("sic_codes", ","),
            "incorporation_date": parse_day_first_date("incorporation_date"),
        }
    )


@step
def company_registrations(companies: DataFrame) -> DataFrame:
    """Convert company register rows to filings. Incorporation is the only filing the register has a date for."""
    return companies.withColumn(
        "filed_on", parse_day_first_date("incorporation_date")
    ).withColumns(
        {
            "filing_date_key": date_key("filed_on"),
            "filing_count": lit(1),
            "filing_type": lit("REGISTRATION"),
            "filing_category": lit("incorporation"),
        }
    )


def rename_airport_coordinates(airports: DataFrame) -> DataFrame:
    """Rename the airport dimension's coordinate columns to the names that `nearest_join` expects."""
    return airports.withColumnsRenamed(
        {"latitude_deg": "latitude", "longitude_deg": "longitude"}
    )


def add_nearest_postcode(points: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each point with valid coordinates with its nearest `postcode` and `distance_km`, rounded to 2 decimals."""
    nearest = nearest_join(
        points,
        locations.select("postcode", "location_sk", *POSITION_COLUMNS),
        "location_sk",
    )
    return nearest.withColumn("distance_km", F.round("distance_km", 2))


@step
def airport_postcodes(airports: DataFrame, locations: DataFrame) -> DataFrame:
    """Map each airport with valid coordinates to its nearest postcode."""
    points = rename_airport_coordinates(airports).select(
        "icao_code", "airport_name", *POSITION_COLUMNS
    )
    return add_nearest_postcode(points, locations)


@step
def station_postcodes(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Map each weather station with valid coordinates to its nearest postcode."""
    return add_nearest_postcode(
        stations.select("point_id", "label", *POSITION_COLUMNS), locations
    )


def explode_key_species(habitats: DataFrame) -> DataFrame:
    """Explode `key_species` into one row per habitat and distinct species, lower-cased as `listed_name`."""
    names = transform(split(lower("key_species"), ","), trimmed)
    listed_name = explode(array_distinct(array_remove(names, ""))).alias("listed_name")
    return habitats.select("habitat_id", "habitat_name", listed_name)


@step
def species_habitats(sightings: DataFrame, habitats: DataFrame) -> DataFrame:
    """Map each sighted species to the habitats that list its earliest common name, or to the default if none do."""
    species = earliest_per_key(
        species_names(sightings).filter(is_non_empty("species_code")),
        ["species_code"],
        ARRIVAL_ORDER,
    )
    joined = species.join(
        explode_key_species(habitats),
        lower("common_name") == col("listed_name"),
        "left",
    )
    return joined.select(
        "species_code",
        "common_name",
        coalesce("habitat_id", lit(region.DEFAULT_HABITAT_ID)).alias("habitat_id"),
        coalesce("habitat_name", lit(region.DEFAULT_HABITAT_NAME)).alias(
            "habitat_name"
        ),
        when(col("listed_name").isNull(), "secondary")
        .otherwise("primary")
        .alias("affinity"),
        lit("all_year").alias("season"),
    )


@step
def owner_companies(jets: DataFrame, companies: DataFrame) -> DataFrame:
    """Match each distinct jet owner name to the closest company name and the latest company with that name."""
    owner_names = (
        jets.filter(is_non_empty("registered_owner"))
        .select("registered_owner")
        .distinct()
    )
    company_names = companies.filter(is_non_empty("company_name")).select(
        upper("company_name").alias("name"),
        "company_number",
        struct(*FILE_ORDER).alias("first_line"),
    )
    matches = match_closest_names(
        owner_names.withColumn("name", upper("registered_owner")),
        latest_values(company_names, ["name"], ["first_line"]),
        "first_line",
        MIN_NAME_MATCH_RATIO,
    )
    return matches.withColumn(
        "match_method", when(col("is_exact"), "exact").otherwise("fuzzy")
    )
