"""Reports on daily weather and wind aggregates and the latest observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, inline, lit, struct

from tarnhouse.operators.ranking import top_k_with_rank
from tarnhouse.operators.rollups import circular_mean, roll_up
from tarnhouse.plans.model import view
from tarnhouse.plans.opendata.ingest.forecasts import power_density
from tarnhouse.plans.opendata.silver import TABLES

WIND_HEIGHTS_M = (10, 80, 120)
LATEST_OBSERVATION_COUNT = 20

OBSERVATIONS = TABLES["fact_weather_observation"]


@view(OBSERVATIONS)
def weather_daily_rollup(observations: DataFrame) -> DataFrame:
    """Aggregate observations by station and date, using the aggregations declared in the fact table's spec."""
    return roll_up(
        observations,
        ["station_point_id", "observation_date"],
        OBSERVATIONS.spec.measures,
        "hours",
    )


@view(TABLES["fact_wind_measurement"])
def wind_height_profile(measurements: DataFrame) -> DataFrame:
    """Compute wind statistics per point, date and height. Aggregates by day first, then unpivots the heights."""
    profiles = []
    for height in WIND_HEIGHTS_M:
        speed = col(f"wind_speed_{height}m_ms")
        profiles.append(
            struct(
                lit(height).alias("height_m"),
                count(speed).alias("hours"),
                avg(speed).alias("avg_speed_ms"),
                F.max(speed).alias("max_speed_ms"),
                avg(power_density(speed)).alias("avg_power_density_wm2"),
                circular_mean(f"wind_direction_{height}m_deg").alias(
                    "mean_direction_deg"
                ),
            )
        )
    daily_stats = measurements.groupBy("point_id", "measurement_date").agg(
        array(*profiles).alias("heights")
    )
    return daily_stats.select("point_id", "measurement_date", inline("heights"))


@view(OBSERVATIONS, TABLES["map_station_to_location"])
def latest_weather_by_postcode(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the latest observations from stations with valid coordinates, with each station's nearest postcode."""
    joined = observations.join(
        stations.withColumnRenamed("point_id", "station_point_id"), "station_point_id"
    )
    key_cols = ["station_point_id", "observation_timestamp"]
    value_cols = [
        "temperature_2m_c",
        "precipitation_mm",
        "wind_speed_10m_ms",
        "nearest_postcode",
        "distance_km",
    ]
    newest_first = joined.select(*key_cols, *value_cols).orderBy(
        desc("observation_timestamp"), "station_point_id"
    )
    return top_k_with_rank(newest_first, LATEST_OBSERVATION_COUNT, "row_no").select(
        *key_cols, "row_no", *value_cols
    )
