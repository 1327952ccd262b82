"""DuckDB reference queries that the tests compare with each streaming job's output once all input is processed."""

from tarnhouse.functions.expected_sql import parse_timestamp_sql
from tarnhouse.plans.audit.expected_sql import TRANSFER_LEDGER
from tarnhouse.plans.opendata.expected_sql import NEWEST_WEATHER_HOURS, TIMED_STATES
from tarnhouse.plans.opendata.ingest.expected_sql import WEATHER_INGEST
from tarnhouse.plans.retail.expected_sql import MART_DAILY_SALES

STREAM_WEATHER_FACT_UPSERT = f"""
SELECT point_id AS station_point_id, moment AS observation_timestamp, response_id, temperature_2m AS temperature_2m_c,
    precipitation AS precipitation_mm, wind_speed_10m AS wind_speed_10m_ms, weather_code
FROM ({NEWEST_WEATHER_HOURS})"""

STREAM_WEATHER_DAILY_WINDOWS = f"""
SELECT point_id AS station_point_id, moment::DATE AS observation_date, count(*) AS readings,
    min(temperature_2m) AS min_temperature_c, max(temperature_2m) AS max_temperature_c,
    max(precipitation) AS max_hourly_precipitation_mm, max(wind_gusts_10m) AS max_gust_ms
FROM (SELECT DISTINCT point_id, {parse_timestamp_sql("hour_text")} AS moment, temperature_2m, precipitation, wind_gusts_10m
    FROM ({WEATHER_INGEST}))
WHERE moment IS NOT NULL GROUP BY ALL"""

STREAM_FLIGHT_DEDUP = f"""
SELECT icao24, snapshot_timestamp, callsign, longitude, latitude, velocity_ms
FROM ({TIMED_STATES}) WHERE ingested_at <= snapshot_timestamp + INTERVAL 96 HOURS
QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_timestamp ORDER BY arrival, state_index) = 1"""

STREAM_SESSION_WINDOWS = """
SELECT brand, time_bucket(INTERVAL 6 HOURS, session_timestamp) - to_hours(range) AS window_start,
    window_start + INTERVAL 24 HOURS AS window_end, count(*) AS sessions,
    count(*) FILTER (is_engaged_session) AS engaged_sessions, coalesce(sum(transactions), 0)::BIGINT AS transactions,
    coalesce(sum(revenue), 0) AS revenue
FROM web_sessions, range(0, 24, 6) WHERE ingest_date - session_timestamp::DATE <= 4 GROUP BY brand, window_start"""

STREAM_DAILY_SALES = f"""
SELECT order_date, brand, order_count, daily_revenue, daily_net_revenue FROM ({MART_DAILY_SALES})"""

STREAM_TRANSFER_ALERTS = f"""
SELECT invoice_id, session, attempts, max_retry, error AS reason, updated_at AS alerted_at
FROM ({TRANSFER_LEDGER}) WHERE status = 'ALERTED'"""
