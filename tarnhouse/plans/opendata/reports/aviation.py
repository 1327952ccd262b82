"""Reports on business jet activity and airport traffic."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_set,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    min_by,
    replace,
    struct,
    upper,
    when,
)

from tarnhouse.functions.dates import date_literal
from tarnhouse.functions.geo import is_valid_position
from tarnhouse.functions.parsing import is_non_empty, or_zero
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.operators.nearest import POSITION_COLUMNS, nearest_join
from tarnhouse.operators.ranking import earliest_per_key, latest
from tarnhouse.operators.rollups import roll_up, roll_up_hierarchy
from tarnhouse.plans.model import Setting, gold, silver, view
from tarnhouse.plans.opendata.ingest.aircraft import OLD_JET_YEARS, registered_jets
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.plans.opendata.staging import rename_airport_coordinates
from tarnhouse.sources.feeds import ARRIVAL_ORDER
from tarnhouse.sources.scratch import materialise

RECENT_DAYS = 30

# Aircraft timestamps are in UTC, but the forecast service reports local time in this zone.
WEATHER_TIME_ZONE = "Europe/London"

# The risk score is a weighted sum of age and usage terms, which reach half their maximum at OLD_JET_YEARS and
# BUSY_MOVEMENT_THRESHOLD respectively.
AGE_WEIGHT = 0.7
BUSY_MOVEMENT_THRESHOLD = 20

MOVEMENTS = TABLES["fact_flight_movement"]
AIRPORTS = TABLES["dim_airport"]

_WEATHER_COLUMNS = [
    "temperature_2m_c",
    "precipitation_mm",
    "visibility_m",
    "weather_code",
]
_WIND_COLUMNS = [
    *("wind_speed_10m_ms", "wind_speed_80m_ms", "wind_speed_120m_ms"),
    *("wind_direction_10m_deg", "wind_direction_80m_deg", "wind_direction_120m_deg"),
    "wind_gusts_10m_ms",
]


def _registration_to_callsign() -> Column:
    return upper(replace("registration", lit("-")))


def _join_jet_activity(
    jets: DataFrame, movements: DataFrame, *aggregates: Column
) -> DataFrame:
    """Left join each jet's latest register entry to its aggregated movements.

    The join key is the callsign, which for a private jet is its registration.
    """
    latest_jets_df = latest(
        jets.filter(is_non_empty("registration")), ["registration"], ARRIVAL_ORDER
    )
    fleet_df = latest_jets_df.withColumn("callsign", _registration_to_callsign())
    activity_df = (
        movements.filter(is_non_empty("callsign"))
        .groupBy(upper("callsign").alias("callsign"))
        .agg(*aggregates)
    )
    return fleet_df.join(activity_df, "callsign", "left")


@silver(registered_jets, MOVEMENTS)
def fleet_enriched(jets: DataFrame, movements: DataFrame) -> DataFrame:
    """Enrich each registered jet with its movement count and last seen time and position."""
    negated_timestamp = lit("1970-01-01").cast("timestamp_ntz") - col(
        "snapshot_timestamp"
    )
    latest_first = struct(negated_timestamp, "icao24")
    return _join_jet_activity(
        jets,
        movements,
        count("*").alias("movements"),
        F.max("snapshot_timestamp").alias("last_seen_at"),
        min_by("icao24", latest_first).alias("icao24"),
        min_by(
            struct(*POSITION_COLUMNS),
            when(is_valid_position(*POSITION_COLUMNS), latest_first),
        ).alias("position"),
    ).select(
        "registration",
        "icao24",
        "manufacturer",
        "aircraft_type",
        "age_years",
        "is_old_jet",
        "registered_owner",
        "last_seen_at",
        col("position.latitude").alias("last_seen_lat"),
        col("position.longitude").alias("last_seen_lon"),
        or_zero("movements").alias("flight_count"),
    )


@gold(registered_jets, MOVEMENTS, Setting.AS_OF)
def aging_fleet_report(jets: DataFrame, movements: DataFrame, as_of: date) -> DataFrame:
    """Return old jets with their recent movement count and a 0 to 1 `risk_score` that rises with age and usage."""
    start_date = as_of - timedelta(RECENT_DAYS)
    end_date = as_of - timedelta(1)
    recent_df = movements.filter(
        col("snapshot_date").between(date_literal(start_date), date_literal(end_date))
    )
    age = col("age_years").cast("double")
    flight_count = or_zero("movements")
    risk_score = AGE_WEIGHT * age / (age + OLD_JET_YEARS) + (
        1 - AGE_WEIGHT
    ) * flight_count / (flight_count + BUSY_MOVEMENT_THRESHOLD)
    old_jets_df = _join_jet_activity(
        jets, recent_df, count("*").alias("movements")
    ).filter("is_old_jet")
    return old_jets_df.select(
        "registration",
        "manufacturer",
        "aircraft_type",
        "age_years",
        "registered_owner",
        "base",
        flight_count.alias("flight_count_30d"),
        risk_score.alias("risk_score"),
        date_literal(as_of).alias("report_date"),
    )


@view(fleet_enriched, TABLES["map_owner_to_company"])
def company_fleet_activity(fleet: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate jets and movements per owning company. `least_confidence` is its lowest name match confidence."""
    return (
        fleet.join(owners, "registered_owner")
        .groupBy("company_number")
        .agg(
            F.min("company_name").alias("company_name"),
            count("*").alias("jets"),
            count_if("is_old_jet").alias("old_jets"),
            F.sum("flight_count").alias("movements"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.min("match_confidence").alias("least_confidence"),
        )
    )


@view(MOVEMENTS, AIRPORTS)
def airport_daily_traffic(movements: DataFrame, airports: DataFrame) -> DataFrame:
    """Assign each aircraft position to its nearest airport and aggregate traffic by airport and day."""
    positions_df = movements.select(
        "icao24",
        "snapshot_date",
        "on_ground",
        "altitude_m",
        "velocity_ms",
        *POSITION_COLUMNS,
    )
    candidates_df = rename_airport_coordinates(airports).select(
        "icao_code", "airport_sk", *POSITION_COLUMNS
    )
    matched_df = nearest_join(positions_df, candidates_df, "airport_sk").filter(
        col("icao_code").isNotNull()
    )
    return matched_df.groupBy(
        col("icao_code").alias("nearest_airport_icao"), "snapshot_date"
    ).agg(
        count("*").alias("movements"),
        count_distinct("icao24").alias("aircraft"),
        count_if("on_ground").alias("ground_movements"),
        avg("altitude_m").alias("avg_altitude_m"),
        avg("velocity_ms").alias("avg_velocity_ms"),
        avg("distance_km").alias("avg_distance_km"),
    )


@silver(
    MOVEMENTS,
    AIRPORTS,
    fleet_enriched,
    TABLES["map_owner_to_company"],
    TABLES["dim_company_scd2"],
)
def map_movement_links(
    movements: DataFrame,
    airports: DataFrame,
    fleet: DataFrame,
    owners: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Link each aircraft position to its nearest airport and to the owning company's version as of that day."""
    movement_cols = ["icao24", "snapshot_timestamp", "snapshot_date"]
    positions_df = materialise(
        movements.select(
            *movement_cols, upper("callsign").alias("callsign"), *POSITION_COLUMNS
        )
    )
    candidates_df = rename_airport_coordinates(airports).select(
        "icao_code", "airport_sk", *POSITION_COLUMNS
    )
    nearest_df = nearest_join(
        positions_df.select(*POSITION_COLUMNS).distinct(), candidates_df, "airport_sk"
    )
    with_airport_df = skew_aware_join(positions_df, nearest_df, POSITION_COLUMNS)

    # Resolve callsign to company once per jet. A company has at most one version per day.
    callsigns_df = fleet.withColumn("callsign", _registration_to_callsign()).filter(
        is_non_empty("callsign")
    )
    jets_df = skew_aware_join(
        earliest_per_key(callsigns_df, ["callsign"], ["registration"]),
        owners,
        "registered_owner",
    )
    versions_df = companies.groupBy("company_number").agg(
        collect_set("valid_from").alias("starts")
    )
    operators_df = skew_aware_join(jets_df, versions_df, "company_number").drop(
        "icao24"
    )
    return skew_aware_join(with_airport_df, operators_df, "callsign").select(
        *movement_cols,
        col("icao_code").alias("nearest_airport_icao"),
        "distance_km",
        "registration",
        col("company_number").alias("operator_company_number"),
        "match_method",
        array_max(
            F.filter("starts", lambda valid_from: valid_from <= col("snapshot_date"))
        ).alias("company_valid_from"),
    )


def flight_weather_conditions(
    movements: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    bronze_wind: DataFrame,
    wind_measurements: DataFrame,
    time_zone: str = WEATHER_TIME_ZONE,
) -> DataFrame:
    """Enrich each known aircraft position with that hour's readings from the nearest weather station and wind point.

    If the nearest point has no reading for that hour, the values are null, with no fallback to another point or hour.
    """
    first_hours_df = bronze_wind.filter(
        (col("hour_index") == 0) & is_non_empty("point_id")
    )
    wind_points_df = earliest_per_key(
        first_hours_df, ["point_id"], ["ingested_at", "response_id"]
    )
    local_time = convert_timezone(lit("UTC"), lit(time_zone), "snapshot_timestamp")
    local_hour = local_time.cast("date").cast("timestamp_ntz") + hour(local_time).cast(
        "interval hour"
    )
    flights_df = movements.select(
        "icao24",
        "snapshot_timestamp",
        local_hour.alias("local_hour"),
        *POSITION_COLUMNS,
    )
    for prefix, points_df in (("station", stations), ("wind", wind_points_df)):
        renames = {name: f"{prefix}_{name}" for name in ("point_id", "distance_km")}
        flights_df = nearest_join(
            flights_df, points_df.select("point_id", *POSITION_COLUMNS), "point_id"
        ).withColumnsRenamed(renames)

    # Join the readings last to keep their columns out of the spatial joins.
    weather_df = observations.selectExpr(
        "station_point_id", "observation_timestamp AS local_hour", *_WEATHER_COLUMNS
    )
    wind_df = wind_measurements.selectExpr(
        "point_id AS wind_point_id",
        "measurement_timestamp AS local_hour",
        *_WIND_COLUMNS,
    )
    for readings_df in (weather_df, wind_df):
        flights_df = skew_aware_join(flights_df, readings_df, readings_df.columns[:2])
    return flights_df.select(
        *("icao24", "snapshot_timestamp", "local_hour"),
        *("station_point_id", "station_distance_km", *_WEATHER_COLUMNS),
        *("wind_point_id", "wind_distance_km", *_WIND_COLUMNS),
    )


@view(MOVEMENTS)
def flight_daily_rollup(movements: DataFrame) -> DataFrame:
    """Aggregate movements by aircraft and day, using the aggregations declared in the fact table's spec."""
    return roll_up(
        movements, ["icao24", "snapshot_date"], MOVEMENTS.spec.measures, "movements"
    )


@view(AIRPORTS)
def airport_hierarchy_rollup(airports: DataFrame) -> DataFrame:
    """Count airports, airports with scheduled service, and runways at every hierarchy level from country down."""
    measures = {
        "airports": lit(1),
        "scheduled_airports": col("scheduled_service").cast("int"),
        "runways": col("num_runways"),
    }
    return roll_up_hierarchy(
        airports.withColumns(measures), AIRPORTS.spec.hierarchy, list(measures)
    )
