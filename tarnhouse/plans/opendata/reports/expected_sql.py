"""Expected report results, as DuckDB SQL over the raw tables. The tests compare each job's output against these."""

from tarnhouse.functions.expected_sql import (
    parse_date_sql,
    distance_km,
    trim_sql,
    is_valid_position_sql,
)
from tarnhouse.plans.opendata import expected_sql as silver
from tarnhouse.plans.opendata.ingest import expected_sql as bronze
from tarnhouse.plans.opendata.region import POSTCODE_AREAS


def _join_arrival_sql(records: str) -> str:
    arrivals_sql = "SELECT record_id, ingested_at, (ingested_at, record_id) AS arrival FROM feed_records"
    return f"SELECT * FROM ({records}) JOIN ({arrivals_sql}) USING (record_id)"


def _aggregate_columns_sql(agg_func: str, *columns: str) -> str:
    return ", ".join(f"{agg_func}({name}) AS {name}" for name in columns)


def _rollup_sql(source_sql: str, levels: list[str], measures_sql: str) -> str:
    levels_sql = ", ".join(levels)
    depth_sql = f"{len(levels)} - bit_count(grouping({levels_sql}))"
    return f"SELECT {depth_sql} AS depth, {levels_sql}, {measures_sql} FROM {source_sql} GROUP BY ROLLUP ({levels_sql})"


WEATHER_DAILY_ROLLUP = f"""
SELECT station_point_id, observation_date, count(*) AS hours,
    {_aggregate_columns_sql("avg", "temperature_2m_c", "apparent_temperature_c", "relative_humidity_pct")},
    {_aggregate_columns_sql("sum", "precipitation_mm", "rain_mm", "snowfall_cm")},
    {_aggregate_columns_sql("avg", "cloud_cover_pct", "visibility_m", "wind_speed_10m_ms", "wind_direction_10m_deg")},
    {_aggregate_columns_sql("max", "wind_gusts_10m_ms")}, {_aggregate_columns_sql("avg", "surface_pressure_hpa")}, {_aggregate_columns_sql("max", "uv_index")},
    first(weather_code ORDER BY frequency DESC, weather_code) AS weather_code
FROM (SELECT *, count(weather_code) OVER (PARTITION BY station_point_id, observation_date, weather_code) AS frequency
    FROM ({silver.FACT_WEATHER_OBSERVATION}))
GROUP BY ALL"""

WIND_HEIGHT_PROFILE = f"""
WITH heights AS (
    SELECT point_id, measurement_date, unnest([10, 80, 120]) AS height_m,
        unnest([wind_speed_10m_ms, wind_speed_80m_ms, wind_speed_120m_ms]) AS speed,
        radians(unnest([wind_direction_10m_deg, wind_direction_80m_deg, wind_direction_120m_deg])) AS angle
    FROM ({silver.FACT_WIND_MEASUREMENT}))
SELECT point_id, measurement_date, height_m, count(speed) AS hours, avg(speed) AS avg_speed_ms,
    max(speed) AS max_speed_ms, avg(0.6125 * pow(speed, 3)) FILTER (speed > 0) AS avg_power_density_wm2,
    IF(pow(sum(sin(angle)), 2) + pow(sum(cos(angle)), 2) >= 1e-12,
        round(10 * degrees(atan2(sum(sin(angle)), sum(cos(angle)))) + 3600) % 3600 / 10, NULL) AS mean_direction_deg
FROM heights GROUP BY ALL"""

LATEST_WEATHER_BY_POSTCODE = f"""
SELECT station_point_id, observation_timestamp,
    row_number() OVER (ORDER BY observation_timestamp DESC, station_point_id) AS row_no, temperature_2m_c,
    precipitation_mm, wind_speed_10m_ms, nearest_postcode, distance_km
FROM ({silver.FACT_WEATHER_OBSERVATION}) JOIN ({silver.MAP_STATION_TO_LOCATION}) ON point_id = station_point_id
QUALIFY row_no <= 20"""

COMPANY_GEOGRAPHY_ROLLUP = _rollup_sql(
    f"({silver.DIM_LOCATION}) LEFT JOIN ({silver.FACT_COMPANY_FILING}) ON postcode = upper(registered_postcode)",
    [
        "country_name",
        "region_name",
        "admin_county",
        "admin_district",
        "admin_ward",
        "postcode",
    ],
    """count(DISTINCT location_sk) AS postcodes, count(company_number) AS companies,
    count(*) FILTER (company_status = 'Active') AS active_companies""",
)

TOP_COMPANY_SECTORS = f"""
SELECT sic_primary, row_number() OVER (ORDER BY count(*) DESC, sic_primary) AS sector_rank, count(*) AS company_count,
    avg(company_age_years) AS avg_age
FROM ({silver.FIRST_COMPANY_LINES}) GROUP BY sic_primary QUALIFY sector_rank <= 20"""

DISTRICT_COVERAGE = f"""
WITH districts AS (
    SELECT prefix || range AS outcode, prefix FROM unnest({list(POSTCODE_AREAS)}) AS areas(prefix), range(1, 100)),
known AS (SELECT postcode FROM ({silver.DIM_LOCATION})),
firms AS (SELECT upper(registered_postcode) AS address FROM ({silver.FACT_COMPANY_FILING})),
lookups AS (SELECT outcode AS asked FROM ({bronze.POSTCODE_INGEST}) WHERE record_type = 'outcode')
SELECT *, (SELECT count(*) FROM lookups WHERE asked = outcode) AS district_lookups,
    (SELECT count(*) FROM known WHERE split_part(postcode, ' ', 1) = outcode) AS postcodes,
    (SELECT count(*) FROM firms WHERE split_part(address, ' ', 1) = outcode) AS companies,
    (SELECT count(*) FROM firms WHERE split_part(address, ' ', 1) = outcode AND address NOT IN (FROM known))
        AS unplaced_companies
FROM districts"""

_FLEET_MOVEMENTS = f"""
(SELECT * FROM ({_join_arrival_sql(bronze.JET_REGISTER_INGEST)}) WHERE registration <> ''
    QUALIFY arrival = max(arrival) OVER (PARTITION BY registration))
LEFT JOIN ({silver.FACT_FLIGHT_MOVEMENT}) ON callsign <> '' AND lower(callsign) = lower(replace(registration, '-', ''))
"""

FLEET_ENRICHED = f"""
SELECT registration, first(icao24 ORDER BY snapshot_timestamp DESC, icao24) AS icao24, manufacturer, aircraft_type,
    age_years, is_old_jet, registered_owner, max(snapshot_timestamp) AS last_seen_at,
    first(latitude ORDER BY snapshot_timestamp DESC, icao24) FILTER (is_located) AS last_seen_lat,
    first(longitude ORDER BY snapshot_timestamp DESC, icao24) FILTER (is_located) AS last_seen_lon,
    count(snapshot_timestamp) AS flight_count
FROM (SELECT *, {is_valid_position_sql("latitude", "longitude")} AS is_located FROM {_FLEET_MOVEMENTS}) GROUP BY ALL"""

COMPANY_FLEET_ACTIVITY = f"""
SELECT company_number, min(company_name) AS company_name, count(*) AS jets, count(*) FILTER (is_old_jet) AS old_jets,
    sum(flight_count)::BIGINT AS movements, max(last_seen_at) AS last_seen_at, min(match_confidence) AS least_confidence
FROM ({FLEET_ENRICHED}) JOIN ({silver.MAP_OWNER_TO_COMPANY}) USING (registered_owner) GROUP BY ALL"""

AGING_FLEET_REPORT = f"""
SELECT *, 0.7 * age_years / (age_years + 15) + 0.3 * flight_count_30d / (flight_count_30d + 20) AS risk_score,
    DATE '2026-07-01' AS report_date
FROM (SELECT registration, manufacturer, aircraft_type, age_years, registered_owner, base,
        count(*) FILTER (snapshot_date BETWEEN '2026-06-01' AND '2026-06-30') AS flight_count_30d
    FROM {_FLEET_MOVEMENTS} WHERE is_old_jet GROUP BY ALL)"""

AIRPORT_DAILY_TRAFFIC = f"""
WITH assigned AS (
    SELECT icao24, snapshot_timestamp, snapshot_date, on_ground, altitude_m, velocity_ms,
        min({{km: {distance_km("latitude", "longitude", "latitude_deg", "longitude_deg")}, sk: airport_sk,
            code: icao_code}}) AS closest
    FROM ({silver.FACT_FLIGHT_MOVEMENT}), ({silver.DIM_AIRPORT})
    WHERE {is_valid_position_sql("latitude", "longitude")} AND {is_valid_position_sql("latitude_deg", "longitude_deg")} GROUP BY ALL)
SELECT closest.code AS nearest_airport_icao, snapshot_date, count(*) AS movements, count(DISTINCT icao24) AS aircraft,
    count(*) FILTER (on_ground) AS ground_movements, avg(altitude_m) AS avg_altitude_m,
    avg(velocity_ms) AS avg_velocity_ms, avg(closest.km) AS avg_distance_km
FROM assigned GROUP BY ALL"""

FLIGHT_DAILY_ROLLUP = f"""
SELECT icao24, snapshot_date, count(*) AS movements, {_aggregate_columns_sql("avg", "longitude", "latitude", "altitude_m")},
    count(*) FILTER (on_ground) AS on_ground, {_aggregate_columns_sql("avg", "velocity_ms", "heading_deg", "vertical_rate_ms")}
FROM ({silver.FACT_FLIGHT_MOVEMENT}) GROUP BY ALL"""

AIRPORT_HIERARCHY_ROLLUP = _rollup_sql(
    f"({silver.DIM_AIRPORT})",
    ["iso_country", "iso_region", "municipality", "icao_code"],
    """count(*) AS airports, count(*) FILTER (scheduled_service) AS scheduled_airports,
    coalesce(sum(num_runways), 0)::BIGINT AS runways""",
)

HABITAT_HIERARCHY_ROLLUP = _rollup_sql(
    f"({silver.DIM_HABITAT})",
    ["biome_name", "landscape_name", "habitat_category_name", "habitat_id"],
    "count(*) AS sites, count(*) FILTER (public_access) AS open_sites, coalesce(sum(area_hectares), 0) AS hectares",
)

_OBSERVATIONS = f"""
SELECT *, species_scientific AS scientific_name FROM ({_join_arrival_sql(bronze.BIRD_OBSERVATION_INGEST)})
WHERE observation_id IS NOT NULL QUALIFY arrival = max(arrival) OVER (PARTITION BY observation_id)"""

SPECIES_UNIFIED = f"""
WITH sighted AS (
    SELECT scientific_name, arg_max(species_code, arrival) AS species_code, arg_max(common_name, arrival) AS called,
        count(DISTINCT (species_code, location_name, observation_date)) AS sightings,
        string_agg(DISTINCT county, ',' ORDER BY county) AS counties, max({parse_date_sql("observation_date")}) AS seen
    FROM ({_join_arrival_sql(bronze.BIRD_SIGHTING_INGEST)}) GROUP BY ALL),
pictured AS (
    SELECT scientific_name, arg_max(species_common, arrival) AS captioned, sum(photos_count)::BIGINT AS photos,
        sum(cc_photos_count)::BIGINT AS open_photos, max({parse_date_sql("observed_on")}) AS taken
    FROM ({_OBSERVATIONS}) GROUP BY ALL)
SELECT scientific_name, species_code, coalesce(called, captioned) AS common_name,
    coalesce(sightings, 0) AS total_sightings, coalesce(photos, 0) AS total_photos,
    coalesce(open_photos, 0) AS cc_photos_available, coalesce(counties, '') AS counties_observed,
    greatest(seen, taken) AS last_observed
FROM sighted FULL JOIN pictured USING (scientific_name) WHERE scientific_name <> ''"""

BIRD_INTELLIGENCE = f"""
WITH species AS (SELECT *, nullif(lower({trim_sql("common_name")}), '') AS listed_name FROM ({SPECIES_UNIFIED})),
sightings AS (
    SELECT DISTINCT scientific_name, species_code, location_name, observation_date,
        month({parse_date_sql("observation_date")}) AS seen_in
    FROM ({bronze.BIRD_SIGHTING_INGEST})),
hotspots AS (
    SELECT scientific_name, first(location_name ORDER BY visits DESC, location_name) AS place, count(*) AS places
    FROM (SELECT scientific_name, location_name, count(*) AS visits
        FROM sightings WHERE location_name <> '' GROUP BY ALL)
    GROUP BY ALL),
seasons AS (
    SELECT scientific_name, first(seen_in ORDER BY frequency DESC, seen_in) AS peak_month,
        sqrt(pow(avg(sin(seen_in * pi() / 6)), 2) + pow(avg(cos(seen_in * pi() / 6)), 2)) AS seasonality_index
    FROM (SELECT *, count(seen_in) OVER (PARTITION BY scientific_name, seen_in) AS frequency FROM sightings)
    GROUP BY ALL),
links AS (
    SELECT scientific_name, ingested_at, unnest(cc_photo_urls) AS url FROM ({_OBSERVATIONS})
    UNION ALL SELECT scientific_name, ingested_at, url_original
    FROM ({_join_arrival_sql(bronze.BIRD_PHOTO_INGEST)}) JOIN species ON listed_name = lower({trim_sql("species_name")})),
photos AS (
    SELECT scientific_name, first(url ORDER BY newest DESC, url) AS url, count(*) AS urls
    FROM (SELECT scientific_name, url, max(ingested_at) AS newest FROM links WHERE url <> '' GROUP BY ALL)
    GROUP BY ALL),
reviews AS (
    SELECT lower({trim_sql("scientific_name")}) AS reviewed, conservation_status, assessed_on FROM species_assessments
    WHERE conservation_status <> '' AND assessed_on <= DATE '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY reviewed ORDER BY assessed_on DESC, assessment_id DESC) = 1)
SELECT scientific_name, species_code, common_name, total_sightings, coalesce(urls, 0) AS cc_photo_count,
    url AS newest_cc_photo_url, coalesce(places, 0) AS hotspot_count, place AS top_hotspot, seasonality_index,
    peak_month, conservation_status, assessed_on, DATE '2026-07-01' AS report_date
FROM species LEFT JOIN photos USING (scientific_name) LEFT JOIN hotspots USING (scientific_name)
LEFT JOIN seasons USING (scientific_name) LEFT JOIN reviews ON reviewed = lower({trim_sql("scientific_name")})"""

COMPANY_REGISTER_CHURN = f"""
WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot_date
    FROM (SELECT DISTINCT snapshot_date FROM company_register) QUALIFY previous_snapshot_date IS NOT NULL),
regional AS (
    SELECT * FROM ({bronze.COMPANY_BULK_INGEST})
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ingest_date, company_number)),
listed AS (
    SELECT DISTINCT snapshot_date AS other_date, {trim_sql("company_number")} AS company_number, true AS is_listed
    FROM company_register),
sides AS (
    SELECT *, ingest_date = snapshot_date AS enters, IF(enters, previous_snapshot_date, snapshot_date) AS other_date
    FROM steps JOIN regional ON ingest_date IN (snapshot_date, previous_snapshot_date))
SELECT snapshot_date, company_number, previous_snapshot_date,
    IF(enters, IF(is_listed, 'moved_in', 'added'), IF(is_listed, 'moved_out', 'removed')) AS change,
    company_name, company_status, postcode, sic_primary
FROM sides LEFT JOIN listed USING (other_date, company_number)
ANTI JOIN (SELECT ingest_date AS other_date, company_number FROM regional) USING (other_date, company_number)"""

_LOCATED_MOVEMENTS = f"""(SELECT * FROM ({silver.FACT_FLIGHT_MOVEMENT}) WHERE {is_valid_position_sql("latitude", "longitude")})"""


def _nearest_candidate_sql(candidates_sql: str, name: str) -> str:
    """Build a subquery and USING clause that join each movement to its nearest candidate.

    `candidates_sql` must select (lat, lon, tie, id) in that order. The match is a (km, tie, id) struct aliased `name`.
    """
    return f"""(SELECT icao24, snapshot_timestamp,
            min({{km: {distance_km("latitude", "longitude", "lat", "lon")}, tie: tie, id: id}}) AS {name}
        FROM {_LOCATED_MOVEMENTS}, ({candidates_sql}) AS candidates(lat, lon, tie, id)
        WHERE {is_valid_position_sql("lat", "lon")} GROUP BY ALL) USING (icao24, snapshot_timestamp)"""


def _first_points_sql(feed: str) -> str:
    return f"""SELECT latitude, longitude, point_id AS tie, point_id FROM weather_responses
        WHERE feed = '{feed}' AND point_id <> '' AND len(hourly.time) > 0
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at, response_id) = 1"""


_AIRPORTS = f"SELECT latitude_deg, longitude_deg, airport_sk, icao_code FROM ({silver.DIM_AIRPORT})"

MAP_MOVEMENT_LINKS = f"""
WITH jets AS (
    SELECT lower(replace(registration, '-', '')) AS called, registration, registered_owner FROM ({FLEET_ENRICHED})
    QUALIFY registration = min(registration) OVER (PARTITION BY called)),
versions AS (SELECT company_number AS versioned, valid_from FROM ({silver.DIM_COMPANY_SCD2}))
SELECT icao24, snapshot_timestamp, snapshot_date, airport.id AS nearest_airport_icao, airport.km AS distance_km,
    registration, company_number AS operator_company_number, match_method, max(valid_from) AS company_valid_from
FROM ({silver.FACT_FLIGHT_MOVEMENT}) LEFT JOIN {_nearest_candidate_sql(_AIRPORTS, "airport")}
LEFT JOIN jets ON called = nullif(lower(callsign), '')
LEFT JOIN ({silver.MAP_OWNER_TO_COMPANY}) USING (registered_owner)
LEFT JOIN versions ON versioned = company_number AND valid_from <= snapshot_date GROUP BY ALL"""

FLIGHT_WEATHER_CONDITIONS = f"""
WITH placed AS (
    SELECT icao24, snapshot_timestamp, station, point,
        date_trunc('hour', snapshot_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London') AS local_hour
    FROM {_LOCATED_MOVEMENTS} LEFT JOIN {_nearest_candidate_sql(_first_points_sql("weather"), "station")}
    LEFT JOIN {_nearest_candidate_sql(_first_points_sql("wind"), "point")})
SELECT icao24, snapshot_timestamp, local_hour, station.id AS station_point_id, station.km AS station_distance_km,
    temperature_2m_c, precipitation_mm, visibility_m, weather_code, point.id AS wind_point_id,
    point.km AS wind_distance_km, wind.wind_speed_10m_ms, wind_speed_80m_ms, wind_speed_120m_ms,
    wind.wind_direction_10m_deg, wind_direction_80m_deg, wind_direction_120m_deg, wind.wind_gusts_10m_ms
FROM placed
LEFT JOIN ({silver.FACT_WEATHER_OBSERVATION}) ON station_point_id = station.id AND observation_timestamp = local_hour
LEFT JOIN ({silver.FACT_WIND_MEASUREMENT}) AS wind ON point_id = point.id AND measurement_timestamp = local_hour"""
