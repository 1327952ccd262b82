"""DuckDB reference queries over the raw tables, used by the tests as the expected output of the exploration jobs."""

from tarnhouse.functions.expected_sql import readable
from tarnhouse.plans.audit.expected_sql import WORK_SESSION_ANALYTICS
from tarnhouse.plans.opendata import expected_sql as silver
from tarnhouse.plans.opendata.ingest import expected_sql as bronze
from tarnhouse.plans.opendata.reports import expected_sql as reports
from tarnhouse.plans.retail.expected_sql import MERCHANT_TRADE_REPORTS

_SCHEMAS = {
    "commerce": ["brands", "order_history", "customer_history", "product_history"],
    "marketing": ["ad_reports", "email_sends", "creator_posts", "web_sessions"],
    "lake": ["weather_responses", "company_register", "feed_records", "stored_files"],
}
_READABLE = " UNION ALL ".join(
    f"SELECT '{table}', '{schema}', count(*), (SELECT count(*) FROM (DESCRIBE {table})), true FROM {table}"
    for schema, tables in _SCHEMAS.items()
    for table in tables
)

CATALOG_TABLE_INVENTORY = f"""
SELECT 'order_items' AS table_name, 'commerce' AS schema_name, 0 AS row_count, 0 AS column_count, false AS is_readable
UNION ALL {_READABLE}"""

ADHOC_SQL_PREVIEW = """
SELECT row_number() OVER (ORDER BY ingested_at DESC, f.record_id DESC) AS row_no, f.record_id::VARCHAR AS record_id,
    left(feed, 200) AS feed, coalesce(left(subject, 200), 'NULL') AS subject,
    coalesce(left(payload, 200), 'NULL') AS payload, count(*) OVER () AS total_rows
FROM feed_records f QUALIFY row_no <= 500"""

TRANSACTIONAL_TABLE_SCAN = silver.DIM_AIRPORT

_PRODUCTS = {
    "private_jets": {
        "rdl_jet_register": bronze.JET_REGISTER_INGEST,
        "rdl_air_traffic": bronze.AIR_TRAFFIC_INGEST,
        "odl_fleet_enriched": reports.FLEET_ENRICHED,
        "adl_aging_fleet_report": reports.AGING_FLEET_REPORT,
    },
    "nw_birds": {
        "rdl_bird_sighting": bronze.BIRD_SIGHTING_INGEST,
        "rdl_bird_observation": bronze.BIRD_OBSERVATION_INGEST,
        "rdl_bird_photo": bronze.BIRD_PHOTO_INGEST,
        "odl_species_unified": reports.SPECIES_UNIFIED,
        "adl_bird_intelligence": reports.BIRD_INTELLIGENCE,
    },
    "core": {
        "rdl_work_sessions": readable("work_sessions"),
        "rdl_merchant_profiles": "FROM merchant_profiles",
        "rdl_trade_routes": "FROM trade_routes",
        "rdl_route_deliveries": "FROM route_deliveries",
        "odl_work_session_analytics": WORK_SESSION_ANALYTICS,
        "adl_merchant_pulse": f"FROM ({MERCHANT_TRADE_REPORTS}) WHERE report = 'merchant_pulse'",
        "adl_trade_flow": f"FROM ({MERCHANT_TRADE_REPORTS}) WHERE report = 'trade_flow'",
    },
}

GOLD_CATALOG_BUILD = " UNION ALL ".join(
    f"""SELECT '{schema}' AS schema_name, '{name}' AS table_name, '{name[:3]}' AS layer, count(*) AS row_count
    FROM ({sql})"""
    for schema, tables in _PRODUCTS.items()
    for name, sql in tables.items()
)
