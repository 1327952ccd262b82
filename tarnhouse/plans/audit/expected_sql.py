"""Expected results of the audit jobs, as DuckDB SQL over the raw tables. Tests compare each job with its query.

SQL cannot produce a block's canonical JSON, so chain verification is tested against a sequential reference
implementation instead.
"""

from tarnhouse.functions.expected_sql import (
    parse_date_sql,
    json_object_sql,
    number,
    ratio_sql,
    readable,
    json_string_sql,
    parse_timestamp_sql,
    trim_sql,
    json_value_sql,
)
from tarnhouse.plans.opendata.ingest import expected_sql as bronze

INGESTION_MANIFESTS = f"""
SELECT feed, ingested_at::DATE AS ingest_date,
    upper(feed) || '-' || strftime(max(ingested_at), '%Y%m%dT%H%M%SZ') AS manifest_id, max(ingested_at) AS finished_at,
    count(j) AS total_records, count(*) - count(j) AS unreadable_records,
    count(DISTINCT subject) FILTER (j IS NOT NULL) AS distinct_subjects, IF(count(j) > 0, 'OK', 'EMPTY') AS status
FROM (SELECT *, {json_object_sql("payload")} AS j FROM feed_records) GROUP BY feed, ingest_date"""

_FILES = """
SELECT volume, object_key, body, sha256(body) AS sha256, strlen(body) AS size_bytes, is_stored, noted
FROM stored_files
LEFT JOIN (SELECT object_key, true AS is_stored, stored_sha256 AS noted FROM stored_files WHERE volume = 'store')
    USING (object_key)
WHERE volume <> 'store' AND body IS NOT NULL"""

DRIVE_SYNC = rf"""
SELECT volume, object_key, sha256, size_bytes,
    CASE WHEN object_key LIKE '%.json' THEN 'application/json' WHEN object_key LIKE '%.md' THEN 'text/markdown'
        ELSE 'application/octet-stream' END AS content_type,
    CASE WHEN is_stored IS NULL THEN 'missing_in_s3' WHEN noted = sha256 THEN 'unchanged' ELSE 'hash_mismatch' END
        AS reason
FROM ({_FILES})
WHERE regexp_full_match(object_key, 'ledger-live/[^/]*\.json|(governance|receipts)/[^/]*\.md|alerts/[^/]*\.[^/]*')"""

RECEIPT_ARCHIVE = rf"""
SELECT object_key[10:] AS filename, volume AS source_volume, count(*) OVER same_name AS copies,
    count(DISTINCT body) OVER same_name AS distinct_contents, sha256, size_bytes,
    noted IS DISTINCT FROM sha256 AS uploaded
FROM ({_FILES}) WHERE regexp_full_match(object_key, 'receipts/[^/]*\.md')
WINDOW same_name AS (PARTITION BY object_key) QUALIFY volume = min(volume) OVER same_name"""

TRANSFER_LEDGER = f"""
WITH steps AS (
    SELECT j, {json_value_sql("invoice_id")} AS invoice_id, {json_value_sql("seq", "BIGINT")} AS seq, {json_value_sql("status")} AS state,
        {parse_timestamp_sql(json_value_sql("timestamp"))} AS moment
    FROM {readable("transfers")} WHERE invoice_id IS NOT NULL AND seq IS NOT NULL AND state IS NOT NULL
    QUALIFY arrival = min(arrival) OVER (PARTITION BY invoice_id, seq)),
invoices AS (
    SELECT invoice_id, first({json_value_sql("session")} ORDER BY seq) AS session,
        first({json_value_sql("source")} ORDER BY seq) AS source,
        first({json_value_sql("destination")} ORDER BY seq) AS destination,
        coalesce(first({json_value_sql("size_bytes", "BIGINT")} ORDER BY seq), 0) AS size_bytes,
        coalesce(first({json_value_sql("max_retry", "INT")} ORDER BY seq), 3) AS max_retry,
        first(moment ORDER BY seq) AS created_at, last(moment ORDER BY seq) AS updated_at,
        count(*) FILTER (state = 'FAILED') AS attempts,
        last({json_value_sql("detail")} ORDER BY seq) FILTER (state = 'FAILED') AS error, list(state ORDER BY seq) AS history
    FROM steps GROUP BY ALL)
SELECT * EXCLUDE (history), IF(history[-1] = 'FAILED' AND attempts >= max_retry, 'ALERTED', history[-1]) AS status,
    IF(status = 'COMPLETED', 'RCPT-' || invoice_id, NULL) AS receipt_id, history
FROM invoices"""

TRANSFER_BATCH_RECEIPTS = f"""
SELECT session, 'BATCH-' || session || '-drive_sync' AS receipt_id, count(*) AS total_invoices,
    count(*) FILTER (status = 'COMPLETED') AS completed, count(*) FILTER (status IN ('FAILED', 'ALERTED')) AS failed,
    coalesce(sum(size_bytes) FILTER (status = 'COMPLETED'), 0)::BIGINT AS total_bytes_transferred
FROM ({TRANSFER_LEDGER}) GROUP BY session"""

LATEST_CHAIN_BLOCKS = rf"""
SELECT chain, row_number() OVER (PARTITION BY chain ORDER BY object_key DESC) AS recency, object_key,
    count(*) OVER (PARTITION BY chain) AS total_blocks, {json_value_sql("block_number", "BIGINT")} AS block_number,
    {json_value_sql("previous_hash")} AS previous_hash, {json_value_sql("block_hash")} AS block_hash
FROM (SELECT *, split_part(object_key, '/', 2) AS chain, {json_object_sql("body")} AS j FROM stored_files)
WHERE volume = 'store' AND regexp_full_match(object_key, 'chains/[^/]*/BLOCK-.*\.json') QUALIFY recency <= 20"""

BUDGET_STATUS = f"""
WITH charges AS (
    SELECT subject AS account, {parse_date_sql(json_value_sql("date"))} AS cost_date,
        {number(json_value_sql("amount_usd"), "DECIMAL(28, 10)")} AS amount
    FROM {readable("cloud_costs")} WHERE account IS NOT NULL AND cost_date IS NOT NULL AND amount IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY account, cost_date, {json_value_sql("service")})),
so_far AS (
    SELECT DISTINCT account, cost_date,
        sum(amount) OVER (PARTITION BY account, last_day(cost_date) ORDER BY cost_date) AS spend
    FROM charges)
SELECT account, cost_date, round(spend, 2) AS current_spend_usd,
    {ratio_sql("spend * 100000000", "6300000000", 4)} AS spend_ratio, day(cost_date) AS days_elapsed,
    {ratio_sql("spend * 100000000", "days_elapsed * 100000000", 2, 31)}::DECIMAL(22, 2) AS projected_month_end_usd,
    CASE WHEN spend >= 59.85 THEN 'CRITICAL' WHEN spend >= 50.4 THEN 'ALERT' WHEN spend >= 37.8 THEN 'WARNING'
        ELSE 'HEALTHY' END AS status
FROM so_far"""

WORK_SESSION_ANALYTICS = f"""
SELECT {json_value_sql("session_id")} AS session_id, {parse_date_sql(json_value_sql("date"))} AS session_date,
    {json_value_sql("tokens_spent", "BIGINT")} AS tokens_spent, {json_value_sql("value_generated", "BIGINT")} AS value_generated,
    value_generated / nullif(tokens_spent, 0) AS efficiency_ratio
FROM {readable("work_sessions")} WHERE session_id <> '' QUALIFY arrival = max(arrival) OVER (PARTITION BY session_id)"""

MODEL_LINEAGE_CLOSURE = f"""
WITH RECURSIVE models AS (
    SELECT {json_value_sql("name")} AS model, {json_value_sql("layer")} AS layer, j ->> '$.depends_on[*]' AS needs,
        coalesce({json_value_sql("contains_pii", "BOOLEAN")}, false) AS pii
    FROM {readable("model_specs")} WHERE model <> '' QUALIFY arrival = max(arrival) OVER (PARTITION BY model)),
edges AS (
    SELECT DISTINCT * FROM (SELECT model AS child, unnest(needs) AS parent FROM models)
    WHERE parent IN (SELECT model FROM models)),
search(model, hops, frontier, seen) AS (
    SELECT child, 1, list(parent), list(parent) FROM edges GROUP BY child
    UNION ALL
    SELECT model, hops + 1, list(DISTINCT parent), seen || list(DISTINCT parent)
    FROM (SELECT *, unnest(frontier) AS child FROM search) JOIN edges USING (child)
    WHERE parent NOT IN seen GROUP BY model, hops, seen),
paths AS (SELECT model AS origin, hops, unnest(frontier) AS reached FROM search)
SELECT model, layer, (SELECT count(*) FROM paths WHERE origin = m.model AND reached <> origin) AS upstream_count,
    (SELECT count(*) FROM paths WHERE reached = m.model AND reached <> origin) AS downstream_count,
    (SELECT coalesce(max(hops), 0) FROM paths WHERE origin = m.model AND reached <> origin) AS max_hops,
    EXISTS (FROM paths WHERE origin = m.model AND reached = origin) AS in_cycle,
    pii OR EXISTS (FROM paths JOIN models up ON up.model = reached WHERE origin = m.model AND up.pii) AS carries_pii
FROM models m"""


def _load_items_sql(
    source: str, loads_sql: str, ingested_sql: str, **aggregates: str
) -> str:
    """Build a breakdown query. `loads_sql` gives each load's date and landed count; `aggregates` use ingested rows."""
    missing_type_sql = (
        " OR ".join(f"{name} = 0" for name in aggregates)
        if source in ("airports", "postcodes")
        else "false"
    )
    return f"""SELECT '{source}' AS source, ingest_date, unnest({list(aggregates)}) AS item,
        unnest([{", ".join(aggregates)}]) AS record_count, total_records, IF(total_records > 0, 'OK', 'EMPTY') AS status,
        {missing_type_sql} AS lacks_record_type, IF('{source}' = 'companies', 'OGL v3.0', NULL) AS licence
    FROM (SELECT ingest_date, count(kept) AS total_records, {", ".join(f"{expr} AS {name}" for name, expr in aggregates.items())}
        FROM ({loads_sql}) AS loads(ingest_date, landed)
        LEFT JOIN (SELECT *, true AS kept FROM ({ingested_sql})) USING (ingest_date) GROUP BY ingest_date)"""


def _feed_loads_sql(*feeds: str) -> str:
    return f"SELECT ingested_at::DATE, count(*) FROM feed_records WHERE feed IN {list(feeds)} GROUP BY ALL"


def _forecast_items_sql(
    feed: str, ingested_sql: str, hours_alias: str, points_alias: str
) -> str:
    loads_sql = f"""SELECT ingested_at::DATE, count(DISTINCT point_id) FROM weather_responses
        WHERE feed = '{feed}' GROUP BY ALL"""
    return _load_items_sql(
        feed,
        loads_sql,
        ingested_sql,
        **{hours_alias: "count(kept)", points_alias: "max(landed)"},
    )


def _tagged_items_sql(source: str, ingested_sql: str, **record_types: str) -> str:
    aggregates = {
        feed: f"count(*) FILTER (record_type = '{name}')"
        for feed, name in record_types.items()
    }
    return _load_items_sql(
        source, _feed_loads_sql(*record_types), ingested_sql, **aggregates
    )


_DESIGNATED_SITES = f"""
SELECT *, origin = 'curated' AND (ingest_date, lower(name)) IN (
    SELECT (ingest_date, lower({trim_sql(json_string_sql("attributes.SSSI_NAME"))})) FROM {readable("designations")}) AS matched
FROM ({bronze.LANDSCAPE_INGEST})"""

BRONZE_LOAD_BREAKDOWN = " UNION ALL ".join(
    [
        _tagged_items_sql(
            "airports",
            bronze.AIRPORT_INGEST,
            airports="airport",
            runways="runway",
            frequencies="frequency",
        ),
        _tagged_items_sql(
            "postcodes",
            bronze.POSTCODE_INGEST,
            outcodes="outcode",
            postcodes="postcode",
        ),
        _forecast_items_sql(
            "weather", bronze.WEATHER_INGEST, "hourly_observations", "grid_points"
        ),
        _forecast_items_sql(
            "wind", bronze.WIND_INGEST, "hourly_measurements", "measurement_points"
        ),
        _load_items_sql(
            "companies",
            "SELECT snapshot_date, count(*) FROM company_register GROUP BY ALL",
            bronze.COMPANY_BULK_INGEST,
            nw="count(kept)",
            total="max(landed)",
        ),
        _load_items_sql(
            "landscapes",
            _feed_loads_sql("sites", "designations"),
            _DESIGNATED_SITES,
            total_sites="count(kept)",
            api_enrichments="count(*) FILTER (matched)",
        ),
    ]
)
