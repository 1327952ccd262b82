"""Expected output of the ingestion jobs, as DuckDB SQL over the raw tables. The tests compare each job against its query."""

from tarnhouse.functions.expected_sql import (
    parse_day_first_date_sql,
    number,
    readable,
    json_string_sql,
    trim_sql,
    json_value_sql,
    parse_integer_sql,
)
from tarnhouse.plans.opendata.ingest.aircraft import JET_MAKES, REGISTER_HEADERS
from tarnhouse.plans.opendata.ingest.companies import CSV_HEADERS
from tarnhouse.plans.opendata.ingest.forecasts import WEATHER_VARIABLES, WIND_VARIABLES
from tarnhouse.plans.opendata.region import COUNTIES, KEY_AIRPORTS, POSTCODE_AREAS

_AREA = f"({'|'.join(POSTCODE_AREAS)})"


def _hourly_rows_sql(feed: str, variables: list[str]) -> str:
    return f"""
    SELECT response_id, place - 1 AS hour_index, ingested_at::DATE AS ingest_date, point_id, point_label, latitude,
        longitude, elevation, timezone, hourly.time[place] AS hour_text,
        {", ".join(f"hourly.{name}[place] AS {name}" for name in variables)}
    FROM (SELECT *, generate_subscripts(hourly.time, 1) AS place FROM weather_responses WHERE feed = '{feed}')"""


WEATHER_INGEST = _hourly_rows_sql("weather", WEATHER_VARIABLES)

WIND_INGEST = f"""
SELECT * EXCLUDE (timezone),
    IF(wind_speed_80m > 0, round(0.6125 * pow(wind_speed_80m, 3), 2), NULL) AS wind_power_density_80m
FROM ({_hourly_rows_sql("wind", WIND_VARIABLES)})"""

_POSITION = f"""{json_value_sql("latitude", "DOUBLE")} AS latitude, {json_value_sql("longitude", "DOUBLE")} AS longitude"""

POSTCODE_INGEST = f"""
SELECT record_id, 'postcode' AS record_type, ingest_date, {json_value_sql("outcode")} AS outcode, NULL AS prefix,
    {json_value_sql("postcode")} AS postcode, {_POSITION}, {json_value_sql("admin_district")} AS admin_district,
    NULL AS admin_districts
FROM {readable("postcodes")}
UNION ALL
SELECT record_id, 'outcode', ingest_date, subject, rtrim(subject, '0123456789'), NULL, {_POSITION}, NULL,
    j ->> '$.admin_district[*]'
FROM {readable("outcodes")} WHERE regexp_full_match(subject, '{_AREA}[1-9][0-9]?')"""

AIRPORT_INGEST = f"""
WITH records AS (
    SELECT *, feed = 'airports' AS is_airport, {number(json_value_sql("latitude_deg"))} AS lat,
        {number(json_value_sql("longitude_deg"))} AS lon
    FROM {readable("airports", "runways", "frequencies")} WHERE feed <> 'airports' OR {json_value_sql("iso_country")} = 'GB')
SELECT record_id, CASE feed WHEN 'airports' THEN 'airport' WHEN 'runways' THEN 'runway' ELSE 'frequency' END
        AS record_type,
    ingest_date, IF(is_airport, {json_string_sql("ident")}, {json_string_sql("airport_ident")}) AS airport_ident,
    IF(is_airport AND lon IS NOT NULL, lat, NULL) AS latitude_deg,
    IF(is_airport AND lat IS NOT NULL, lon, NULL) AS longitude_deg,
    IF(is_airport, coalesce(lat BETWEEN 52.5 AND 55 AND lon BETWEEN -4 AND -1.5, false), NULL) AS in_nw_england,
    IF(is_airport, airport_ident IN {KEY_AIRPORTS}, NULL) AS is_key_nw, {json_value_sql("id")} AS id,
    {json_value_sql("name")} AS name, {json_value_sql("length_ft")} AS length_ft, {json_value_sql("surface")} AS surface,
    {json_value_sql("frequency_mhz")} AS frequency_mhz
FROM records"""

COMPANY_BULK_INGEST = f"""
WITH cells AS (
    SELECT line_no, snapshot_date, {", ".join(f"{trim_sql(name)} AS {name}" for name in CSV_HEADERS)}
    FROM company_register),
lines AS (
    SELECT *, [code FOR code IN [sic_text_1, sic_text_2, sic_text_3, sic_text_4] IF code <> ''] AS sic_codes FROM cells)
SELECT line_no, snapshot_date AS ingest_date, company_number, company_name, company_status, company_category,
    incorporation_date,
    floor((DATE '2026-07-01' - {parse_day_first_date_sql("incorporation_date")}) / 365)::INT AS company_age_years,
    postcode, post_town, county, sic_codes, coalesce(sic_codes[1], '') AS sic_primary, account_category,
    IF(num_mort_charges = '', 0, {parse_integer_sql("num_mort_charges")}) AS num_charges,
    coalesce(num_charges > 0, false) AS has_charges, uri
FROM lines WHERE company_number <> '' AND regexp_matches(upper(postcode), '^{_AREA}[0-9]')"""

LANDSCAPE_INGEST = f"""
WITH curated AS (
    SELECT ingest_date, lower({json_string_sql("name")}) AS name_key, j FROM {readable("sites")} WHERE name_key <> ''
    QUALIFY arrival = max(arrival) OVER (PARTITION BY ingest_date, name_key)),
official AS (
    SELECT ingest_date, {trim_sql(json_value_sql("attributes.SSSI_NAME"))} AS title, lower(title) AS name_key,
        {json_value_sql("attributes.STATUS")} AS ne_status, {json_value_sql("attributes.HECTARES", "DOUBLE")} AS hectares
    FROM {readable("designations")} WHERE name_key <> ''
    QUALIFY arrival = max(arrival) OVER (PARTITION BY ingest_date, name_key)),
sites AS (
    SELECT ingest_date, {json_value_sql("name")} AS name, 'curated' AS origin, {json_value_sql("designation")} AS designation,
        {json_value_sql("biome")} AS biome, {json_value_sql("landscape_type")} AS landscape_type,
        {json_value_sql("habitat_category")} AS habitat_category, {json_value_sql("area_hectares", "DOUBLE")} AS area_hectares,
        {json_value_sql("lat", "DOUBLE")} AS lat, {json_value_sql("lon", "DOUBLE")} AS lon,
        {json_value_sql("public_access", "BOOLEAN")} AS public_access, {json_value_sql("key_species")} AS key_species, ne_status,
        hectares AS ne_hectares
    FROM curated LEFT JOIN official USING (ingest_date, name_key)
    UNION ALL
    SELECT ingest_date, title, 'official', 'SSSI', 'Temperate', 'SSSI', 'Mixed', hectares, NULL, NULL, true, NULL,
        ne_status, NULL
    FROM official ANTI JOIN curated USING (ingest_date, name_key))
SELECT ingest_date, name, origin, replace(replace(lower(name), ' ', '_'), '&', 'and') AS habitat_id, designation, biome,
    landscape_type, replace(upper(designation), ' ', '_') AS landscape_code, habitat_category,
    regexp_replace(upper(habitat_category), '[ /]', '_', 'g') AS habitat_cat_code, area_hectares, lat, lon,
    coalesce(lat BETWEEN 53 AND 55.8 AND lon BETWEEN -3.6 AND -1.8, false) AS in_nw_bbox, public_access, key_species,
    ne_status, ne_hectares
FROM sites"""

_REGISTER_CELLS = ", ".join(
    trim_sql("coalesce(" + ", ".join(f"(j ->> '{header}')" for header in headers) + ")")
    + f" AS {name}"
    for name, headers in REGISTER_HEADERS.items()
)

JET_REGISTER_INGEST = f"""
WITH cells AS (SELECT record_id, ingest_date, {_REGISTER_CELLS} FROM {readable("aircraft_register")}),
aircraft AS (SELECT *, {parse_integer_sql("year_of_manufacture")} AS built FROM cells)
SELECT record_id, ingest_date, registration, manufacturer, aircraft_type, built AS year_of_manufacture,
    2026 - nullif(built, 0) AS age_years, coalesce(age_years >= 15, false) AS is_old_jet, registered_owner, status, base
FROM aircraft WHERE regexp_matches(manufacturer || ' ' || aircraft_type, '{"|".join(JET_MAKES)}', 'i')"""

# One row per snapshot and state vector, with every field used downstream.
AIRCRAFT_STATES = f"""
SELECT record_id, place - 1 AS state_index, ingest_date, state ->> 0 AS icao24, {trim_sql("state ->> 1")} AS callsign,
    state ->> 2 AS origin_country, (state ->> 5)::DOUBLE AS longitude, (state ->> 6)::DOUBLE AS latitude,
    (state ->> 7)::DOUBLE AS altitude_m, (state ->> 8)::BOOLEAN AS on_ground, (state ->> 9)::DOUBLE AS velocity_ms,
    snapshot_time, 'NW_ENGLAND' AS region, (state ->> 10)::DOUBLE AS heading_deg,
    (state ->> 11)::DOUBLE AS vertical_rate_ms, (state ->> 13)::DOUBLE AS geo_altitude_m, ingested_at, arrival
FROM (SELECT * EXCLUDE (states), unnest(states) AS state, generate_subscripts(states, 1) AS place
    FROM (SELECT record_id, ingest_date, ingested_at, arrival, j -> '$.states[*]' AS states,
            coalesce({json_value_sql("time", "BIGINT")}, 0) AS snapshot_time
        FROM {readable("air_states")}))"""

AIR_TRAFFIC_INGEST = f"""
SELECT * EXCLUDE (heading_deg, vertical_rate_ms, geo_altitude_m, ingested_at, arrival) FROM ({AIRCRAFT_STATES})"""

BIRD_SIGHTING_INGEST = f"""
SELECT record_id, ingest_date, {json_string_sql("speciesCode")} AS species_code, {json_string_sql("comName")} AS common_name,
    {json_string_sql("sciName")} AS scientific_name, {json_string_sql("locName")} AS location_name,
    {json_value_sql("lat", "DOUBLE")} AS latitude, {json_value_sql("lng", "DOUBLE")} AS longitude,
    {json_string_sql("obsDt")} AS observation_date, {json_value_sql("howMany", "INT")} AS how_many,
    {json_string_sql("obsReviewed")} = 'true' AS is_reviewed, {json_string_sql("obsValid")} = 'true' AS is_valid,
    subject AS region_code, (MAP {COUNTIES})[subject] AS county
FROM {readable("bird_sightings")}"""

BIRD_OBSERVATION_INGEST = f"""
SELECT record_id, ingest_date, {json_value_sql("id", "BIGINT")} AS observation_id,
    {json_value_sql("taxon.id", "BIGINT")} AS taxon_id, {json_string_sql("taxon.name")} AS species_scientific,
    {json_string_sql("taxon.preferred_common_name")} AS species_common, {json_string_sql("observed_on")} AS observed_on,
    {json_string_sql("place_guess")} AS place_guess, {json_value_sql("geojson.coordinates[1]", "DOUBLE")} AS latitude,
    {json_value_sql("geojson.coordinates[0]", "DOUBLE")} AS longitude, {json_string_sql("quality_grade")} AS quality_grade,
    len(photos) AS photos_count, len(urls) AS cc_photos_count, urls AS cc_photo_urls
FROM (SELECT *, [replace({json_string_sql("url", "photo")}, 'square', 'medium')
            FOR photo IN photos IF starts_with({json_string_sql("license_code", "photo")}, 'cc')] AS urls
    FROM (SELECT *, json_extract(j, '$.photos[*]') AS photos FROM {readable("bird_observations")}))"""

BIRD_PHOTO_INGEST = f"""
WITH ids AS (SELECT *, unnest(json_keys(j, '$.query.pages')) AS page_id FROM {readable("photo_searches")}),
results AS (SELECT * REPLACE (json_extract(j, '$.query.pages."' || page_id || '"') AS j) FROM ids)
SELECT record_id, page_id, ingest_date, subject AS species_name, {json_string_sql("title")} AS title,
    {json_string_sql("imageinfo[0].url")} AS url_original, {json_string_sql("imageinfo[0].thumburl")} AS url_thumbnail,
    {json_value_sql("imageinfo[0].width", "INT")} AS width, {json_value_sql("imageinfo[0].height", "INT")} AS height,
    {json_string_sql("imageinfo[0].mime")} AS mime_type,
    {json_string_sql("imageinfo[0].extmetadata.LicenseShortName.value")} AS license,
    coalesce({json_value_sql("imageinfo[0].extmetadata.Artist.value")}, 'unknown') AS artist,
    left({json_string_sql("imageinfo[0].extmetadata.ImageDescription.value")}, 500) AS description
FROM results WHERE license ILIKE '%cc%' OR license ILIKE '%public domain%'"""
