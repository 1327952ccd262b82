"""Expected output of the silver jobs, as DuckDB SQL over the raw tables. The tests compare each job against its query.

Nearest-neighbour and fuzzy name matches compare all pairs here; the jobs must give the same results without doing so.
"""

from tarnhouse.functions.expected_sql import (
    OPEN_END_DATE,
    date_key,
    parse_day_first_date_sql,
    distance_km,
    parse_boolean_sql,
    ratio_sql,
    readable,
    json_string_sql,
    parse_timestamp_sql,
    trim_sql,
    is_valid_position_sql,
    json_value_sql,
    parse_integer_sql,
)
from tarnhouse.operators.expected_sql import check_results_sql
from tarnhouse.plans.opendata.ingest import expected_sql as bronze
from tarnhouse.plans.opendata.silver import TABLES

_PLACE_NAMES = [
    "admin_county",
    "admin_district",
    "admin_ward",
    "parish",
    "parliamentary_constituency",
    "lsoa",
    "msoa",
]

DIM_LOCATION = f"""
WITH firsts AS (
    SELECT *, {json_string_sql("postcode")} AS postcode FROM {readable("postcodes")} WHERE postcode <> ''
    QUALIFY arrival = min(arrival) OVER (PARTITION BY postcode))
SELECT postcode, row_number() OVER (ORDER BY arrival) AS location_sk, {json_string_sql("outcode")} AS outcode,
    {json_string_sql("incode")} AS incode, {json_value_sql("latitude", "DOUBLE")} AS latitude,
    {json_value_sql("longitude", "DOUBLE")} AS longitude, {json_value_sql("eastings", "INT")} AS eastings,
    {json_value_sql("northings", "INT")} AS northings, {json_string_sql("country")} AS country_name,
    {json_string_sql("region")} AS region_name, {", ".join(f"{json_string_sql(name)} AS {name}" for name in _PLACE_NAMES)},
    DATE '2026-07-01' AS valid_from, {OPEN_END_DATE} AS valid_to, true AS is_current
FROM firsts"""

DIM_WEATHER_STATION = """
WITH firsts AS (
    SELECT * FROM weather_responses WHERE feed = 'weather' AND point_id <> '' AND len(hourly.time) > 0
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at, response_id) = 1)
SELECT point_id, row_number() OVER (ORDER BY ingested_at, response_id) AS station_sk,
    coalesce(point_label, '') AS label, latitude, longitude, elevation AS elevation_m,
    CASE WHEN regexp_matches(point_label, 'airport|aerodrome', 'i') THEN 'aviation'
        WHEN regexp_matches(point_label, 'coastal|bay', 'i') THEN 'coastal'
        WHEN regexp_matches(point_label, 'hill|orme', 'i') THEN 'elevated' ELSE 'urban' END AS station_type
FROM firsts"""

_RUNWAYS = f"""
SELECT *, {json_string_sql("id")} AS runway_id, {json_string_sql("airport_ident")} AS airport_ident, {json_string_sql("surface")} AS surface,
    {parse_integer_sql(json_value_sql("length_ft"))} AS length_ft, min(arrival) OVER (PARTITION BY runway_id) AS first_arrival
FROM {readable("runways")} WHERE runway_id <> '' QUALIFY arrival = max(arrival) OVER (PARTITION BY runway_id)"""

SPEC_DRIVEN_DIMENSION = f"""
SELECT runway_id, row_number() OVER (ORDER BY first_arrival) AS runway_sk, airport_ident, surface,
    {json_string_sql("le_ident")} AS le_ident, length_ft, {parse_integer_sql(json_value_sql("width_ft"))} AS width_ft,
    {parse_boolean_sql(json_value_sql("lighted"))} AS lighted, {parse_boolean_sql(json_value_sql("closed"))} AS closed
FROM ({_RUNWAYS})"""

DIM_AIRPORT = f"""
WITH lasts AS (
    SELECT *, min(arrival) OVER (PARTITION BY airport_ident) AS first_arrival
    FROM ({bronze.AIRPORT_INGEST}) JOIN {readable("airports")} USING (record_id) WHERE airport_ident <> ''
    QUALIFY arrival = max(arrival) OVER (PARTITION BY airport_ident)),
strips AS (
    SELECT airport_ident, count(*) AS runways, max(length_ft) FILTER (length_ft > 0) AS longest,
        first(surface ORDER BY length_ft DESC, arrival) FILTER (length_ft > 0) AS longest_surface
    FROM ({_RUNWAYS}) GROUP BY ALL)
SELECT airport_ident AS icao_code, row_number() OVER (ORDER BY first_arrival) AS airport_sk,
    {json_string_sql("iata_code")} AS iata_code, {json_string_sql("name")} AS airport_name, {json_string_sql("type")} AS airport_type,
    latitude_deg, longitude_deg,
    IF({json_string_sql("elevation_ft")} = '', 0, {parse_integer_sql(json_value_sql("elevation_ft"))}) AS elevation_ft,
    {json_string_sql("municipality")} AS municipality, {json_string_sql("scheduled_service")} = 'yes' AS scheduled_service,
    'GB' AS iso_country, {json_string_sql("iso_region")} AS iso_region, in_nw_england, is_key_nw,
    coalesce(runways, 0) AS num_runways, longest AS longest_runway_ft, coalesce(longest_surface, '') AS runway_surface
FROM lasts LEFT JOIN strips USING (airport_ident)"""

DIM_HABITAT = f"""
SELECT habitat_id, dense_rank() OVER (ORDER BY habitat_id) AS habitat_sk, name AS habitat_name, designation,
    biome AS biome_name, landscape_code, landscape_type AS landscape_name, habitat_cat_code,
    habitat_category AS habitat_category_name, area_hectares, lat AS centroid_lat, lon AS centroid_lon, public_access,
    key_species
FROM ({bronze.LANDSCAPE_INGEST})
QUALIFY row_number() OVER (PARTITION BY habitat_id ORDER BY ingest_date DESC, origin, name) = 1"""


def _scd2_versions_sql(
    states: str, key: str, surrogate_key: str, tracked_columns: str
) -> str:
    return f"""
    WITH starts AS (
        SELECT * FROM ({states})
        QUALIFY ({tracked_columns}) IS DISTINCT FROM lag(({tracked_columns})) OVER (PARTITION BY {key} ORDER BY ingest_date))
    SELECT {key}, ingest_date AS valid_from, row_number() OVER (ORDER BY {key}, ingest_date) AS {surrogate_key},
        {tracked_columns}, lead(ingest_date, 1, {OPEN_END_DATE}) OVER (PARTITION BY {key} ORDER BY ingest_date) AS valid_to,
        valid_to = {OPEN_END_DATE} AS is_current
    FROM starts"""


_SIGHTED_SPECIES = f"""
SELECT {json_string_sql("speciesCode")} AS species_code, ingest_date, {trim_sql(json_value_sql("comName"))} AS common_name,
    {trim_sql(json_value_sql("sciName"))} AS scientific_name
FROM {readable("bird_sightings")} WHERE species_code <> ''"""

DIM_SPECIES_SCD2 = _scd2_versions_sql(
    f"{_SIGHTED_SPECIES} QUALIFY arrival = max(arrival) OVER (PARTITION BY species_code, ingest_date)",
    "species_code",
    "species_sk",
    "common_name, scientific_name",
)

_SECTORS = "coalesce(array_to_string(sic_codes, ','), '') AS sic_codes"

DIM_COMPANY_SCD2 = _scd2_versions_sql(
    f"""SELECT company_number, ingest_date, company_name, company_status, company_category AS company_type, {_SECTORS},
        {parse_day_first_date_sql("incorporation_date")} AS incorporation_date, postcode AS registered_postcode, has_charges
    FROM ({bronze.COMPANY_BULK_INGEST})
    QUALIFY line_no = max(line_no) OVER (PARTITION BY company_number, ingest_date)""",
    "company_number",
    "company_sk",
    "company_name, company_status, company_type, sic_codes, incorporation_date, registered_postcode, has_charges",
)


def _latest_hourly_sql(hourly_sql: str) -> str:
    return f"""
    SELECT *, {parse_timestamp_sql("hour_text")} AS moment
    FROM ({hourly_sql}) JOIN (SELECT response_id, ingested_at FROM weather_responses) USING (response_id)
    WHERE moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_id, moment ORDER BY (ingested_at, response_id, hour_index) DESC) = 1
    """


NEWEST_WEATHER_HOURS = _latest_hourly_sql(bronze.WEATHER_INGEST)

FACT_WEATHER_OBSERVATION = f"""
SELECT point_id AS station_point_id, moment AS observation_timestamp, moment::DATE AS observation_date,
    {date_key("moment")} AS observation_date_key, temperature_2m AS temperature_2m_c,
    apparent_temperature AS apparent_temperature_c, relative_humidity_2m AS relative_humidity_pct,
    precipitation AS precipitation_mm, rain AS rain_mm, snowfall AS snowfall_cm, cloud_cover AS cloud_cover_pct,
    visibility AS visibility_m, wind_speed_10m AS wind_speed_10m_ms, wind_direction_10m AS wind_direction_10m_deg,
    wind_gusts_10m AS wind_gusts_10m_ms, surface_pressure AS surface_pressure_hpa, uv_index, weather_code
FROM ({NEWEST_WEATHER_HOURS})"""

FACT_WIND_MEASUREMENT = f"""
SELECT point_id, moment AS measurement_timestamp, moment::DATE AS measurement_date,
    {date_key("moment")} AS measurement_date_key, wind_speed_10m AS wind_speed_10m_ms,
    wind_speed_80m AS wind_speed_80m_ms, wind_speed_120m AS wind_speed_120m_ms,
    wind_direction_10m AS wind_direction_10m_deg, wind_direction_80m AS wind_direction_80m_deg,
    wind_direction_120m AS wind_direction_120m_deg, wind_gusts_10m AS wind_gusts_10m_ms,
    wind_power_density_80m AS wind_power_density_80m_wm2
FROM ({_latest_hourly_sql(bronze.WIND_INGEST)})"""

TIMED_STATES = f"""
SELECT *, make_timestamp(snapshot_time * 1000000) AS snapshot_timestamp
FROM ({bronze.AIRCRAFT_STATES}) WHERE snapshot_time > 0 AND icao24 <> ''"""

FACT_FLIGHT_MOVEMENT = f"""
SELECT icao24, snapshot_timestamp, snapshot_timestamp::DATE AS snapshot_date,
    {date_key("snapshot_timestamp")} AS snapshot_date_key, callsign, coalesce(origin_country, '') AS origin_country,
    longitude, latitude, coalesce(altitude_m, geo_altitude_m) AS altitude_m, coalesce(on_ground, false) AS on_ground,
    velocity_ms, heading_deg, vertical_rate_ms
FROM ({TIMED_STATES})
QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_time ORDER BY arrival DESC, state_index DESC) = 1"""

FACT_COMPANY_FILING = f"""
SELECT company_number, company_name, {date_key(parse_day_first_date_sql("incorporation_date"))} AS filing_date_key,
    postcode AS registered_postcode, company_status, company_category, sic_primary, account_category, 1 AS filing_count,
    'REGISTRATION' AS filing_type, 'incorporation' AS filing_category
FROM ({bronze.COMPANY_BULK_INGEST})
QUALIFY row_number() OVER (PARTITION BY company_number ORDER BY ingest_date DESC, line_no DESC) = 1"""

MAP_POSTCODE_TO_LOCATION = (
    f"SELECT postcode, location_sk, outcode, latitude, longitude FROM ({DIM_LOCATION})"
)

FIRST_COMPANY_LINES = f"""
SELECT * FROM ({bronze.COMPANY_BULK_INGEST})
QUALIFY row_number() OVER (PARTITION BY company_number ORDER BY ingest_date, line_no) = 1"""

MAP_COMPANY_TO_POSTCODE = f"""
SELECT company_number, company_name, postcode AS registered_postcode, {_SECTORS}, company_status
FROM ({FIRST_COMPANY_LINES})"""


def _nearest_postcodes_sql(
    places_sql: str, select_columns: str, latitude: str, longitude: str
) -> str:
    distance = distance_km(
        f"p.{latitude}", f"p.{longitude}", "c.latitude", "c.longitude"
    )
    return f"""
    SELECT {select_columns}, coalesce(arg_min(postcode, ({distance}, location_sk)), '') AS nearest_postcode,
        round(min({distance}) FILTER (postcode IS NOT NULL), 2) AS distance_km
    FROM ({places_sql}) p LEFT JOIN (FROM ({DIM_LOCATION}) WHERE {is_valid_position_sql("latitude", "longitude")}) c ON true
    WHERE {is_valid_position_sql(f"p.{latitude}", f"p.{longitude}")} GROUP BY ALL"""


MAP_AIRPORT_TO_LOCATION = _nearest_postcodes_sql(
    DIM_AIRPORT,
    "icao_code, airport_name, latitude_deg, longitude_deg",
    "latitude_deg",
    "longitude_deg",
)

MAP_STATION_TO_LOCATION = _nearest_postcodes_sql(
    DIM_WEATHER_STATION, "point_id, label", "latitude", "longitude"
)

MAP_HABITAT_TO_LOCATION = _nearest_postcodes_sql(
    DIM_HABITAT, "habitat_id, habitat_name", "centroid_lat", "centroid_lon"
)

LISTED_SPECIES = f"""
SELECT DISTINCT habitat_id, habitat_name, lower({trim_sql("piece")}) AS listed_name
FROM (SELECT *, unnest(string_split(key_species, ',')) AS piece FROM ({DIM_HABITAT})) WHERE listed_name <> ''"""

MAP_SPECIES_TO_HABITAT = f"""
SELECT species_code, coalesce(habitat_id, 'general_nw') AS habitat_id, common_name,
    coalesce(habitat_name, 'General NW England') AS habitat_name,
    IF(listed_name IS NULL, 'secondary', 'primary') AS affinity, 'all_year' AS season
FROM ({_SIGHTED_SPECIES} QUALIFY arrival = min(arrival) OVER (PARTITION BY species_code))
LEFT JOIN ({LISTED_SPECIES}) ON listed_name = lower(common_name)"""

MAP_OWNER_TO_COMPANY = f"""
WITH owners AS (
    SELECT DISTINCT registered_owner, upper(registered_owner) AS wanted
    FROM ({bronze.JET_REGISTER_INGEST}) WHERE registered_owner <> ''),
firms AS (
    SELECT upper(company_name) AS firm, last(company_number ORDER BY ingest_date, line_no) AS company_number,
        min((ingest_date, line_no)) AS first_line
    FROM ({bronze.COMPANY_BULK_INGEST}) WHERE company_name <> '' GROUP BY ALL),
pairs AS (
    SELECT *, least(length(wanted), length(firm)) AS shorter, greatest(length(wanted), length(firm)) AS longer
    FROM owners JOIN firms ON contains(wanted, firm) OR contains(firm, wanted))
SELECT registered_owner, company_number, firm AS company_name, {ratio_sql("shorter", "longer", 3)} AS match_confidence,
    IF(wanted = firm, 'exact', 'fuzzy') AS match_method
FROM pairs WHERE 5 * shorter > 3 * longer
QUALIFY row_number() OVER (PARTITION BY registered_owner ORDER BY shorter / longer DESC, first_line) = 1"""

_TABLES = {
    "dim_date": f"""SELECT {date_key("range")} AS date_key
        FROM range(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY)""",
    "dim_location": DIM_LOCATION,
    "dim_weather_station": DIM_WEATHER_STATION,
    "dim_airport": DIM_AIRPORT,
    "dim_habitat": DIM_HABITAT,
    "dim_species_scd2": DIM_SPECIES_SCD2,
    "dim_company_scd2": DIM_COMPANY_SCD2,
    "fact_weather_observation": FACT_WEATHER_OBSERVATION,
    "fact_wind_measurement": FACT_WIND_MEASUREMENT,
    "fact_flight_movement": FACT_FLIGHT_MOVEMENT,
    "fact_company_filing": FACT_COMPANY_FILING,
    "map_postcode_to_location": MAP_POSTCODE_TO_LOCATION,
    "map_company_to_postcode": MAP_COMPANY_TO_POSTCODE,
    "map_airport_to_location": MAP_AIRPORT_TO_LOCATION,
    "map_station_to_location": MAP_STATION_TO_LOCATION,
    "map_species_to_habitat": MAP_SPECIES_TO_HABITAT,
    "map_owner_to_company": MAP_OWNER_TO_COMPANY,
}

LAKEHOUSE_BUILD = f"""
SELECT table_name, split_part(table_name, '_', 1) AS table_type, record_count,
    IF(record_count > 0, 'OK', 'EMPTY') AS status,
    IF(record_count > 0, 'odl/' || table_type || '/' || table_name, NULL) AS folder
FROM ({" UNION ALL ".join(f"SELECT '{name}', count(*) FROM ({query})" for name, query in _TABLES.items())})
    AS built(table_name, record_count)"""

LAKE_TEST_REPORT = check_results_sql(
    [
        check
        for name, table in TABLES.items()
        if name.startswith("fact_")
        for check in table.spec.checks
    ],
    _TABLES,
)
