"""Reference DuckDB queries over the raw tables. Tests compare each retail job's output with the matching query."""

from tarnhouse.functions.expected_sql import (
    OPEN_END_DATE,
    parse_date_sql,
    parse_boolean_sql,
    json_object_sql,
    mean,
    number,
    ratio_sql,
    readable,
    record_hash_sql,
    parse_timestamp_sql,
    trim_sql,
    json_value_sql,
    parse_integer_sql,
)
from tarnhouse.plans.retail.drops import ShopDataset, load_shop_datasets
from tarnhouse.sources.raw import (
    CUSTOMER_HISTORY,
    ORDER_HISTORY,
    PRODUCT_HISTORY,
    HistoryTable,
)


def _versions_sql(table: HistoryTable) -> str:
    columns = [*table.content, "source_system", "ingest_time"]
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["ingest_date", "ingest_ts", *columns]
    )
    return f"""
    SELECT brand, {table.id}, row_number() OVER (PARTITION BY brand, {table.id} ORDER BY {order_by}) AS row_version,
        {", ".join(table.content[1:])}, source_system, ingest_date, ingest_ts, row_version = 1 AS is_latest,
        count(*) OVER (PARTITION BY brand, {table.id}) AS version_count, {record_hash_sql(table.content)} AS record_hash
    FROM (SELECT *, {parse_timestamp_sql("ingest_time")} AS ingest_ts FROM {table.name})"""


ORDER_VERSIONS = f"""
SELECT * REPLACE ({parse_timestamp_sql("order_timestamp")} AS order_timestamp) FROM ({_versions_sql(ORDER_HISTORY)})"""

CUSTOMER_VERSIONS = f"""
SELECT brand, customer_id, row_version, email, first_name, last_name, phone, city, country, customer_segment,
    {parse_date_sql("signup_date")} AS registration_date, gender,
    IF(source_system = 'hosted', coalesce(is_subscribed IN ('true', 'True', '1', 'yes'), false),
        {parse_boolean_sql("is_subscribed")}) AS is_marketing_opted_in,
    source_system, ingest_date, ingest_ts, is_latest, version_count, record_hash
FROM ({_versions_sql(CUSTOMER_HISTORY)})"""

PRODUCT_VERSIONS = f"""SELECT * REPLACE ({parse_boolean_sql("is_active")} AS is_active) FROM ({_versions_sql(PRODUCT_HISTORY)})"""

FACT_ORDERS = f"""
SELECT brand, order_id AS order_nk, md5(order_id || '|' || brand) AS order_sk,
    md5(customer_id || '|' || brand) AS customer_sk, order_timestamp, order_timestamp::DATE AS order_date,
    year(order_date) AS order_year, month(order_date) AS order_month, dayofweek(order_date) AS order_day_of_week,
    total_amount, discount_amount, shipping_cost, total_amount + shipping_cost AS gross_revenue,
    total_amount - coalesce(discount_amount, 0) AS net_revenue, status, payment_method, promo_code, delivery_method,
    fulfilment_centre, item_count, source_system, ingest_date
FROM ({ORDER_VERSIONS}) WHERE is_latest"""

DIM_CUSTOMERS = f"""
SELECT brand, customer_id AS customer_nk, md5(customer_id || '|' || brand) AS customer_sk, email, first_name,
    last_name, phone, city, country, customer_segment, registration_date, gender, is_marketing_opted_in,
    source_system, ingest_date
FROM ({CUSTOMER_VERSIONS}) WHERE is_latest
QUALIFY row_number() OVER (PARTITION BY email ORDER BY registration_date DESC, ingest_date DESC, brand, customer_id) = 1
"""

DIM_PRODUCTS = f"""
SELECT brand, product_id AS product_nk, md5(product_id || '|' || brand) AS product_sk, product_name, colour, category,
    subcategory, current_price, cost_price, rrp,
    IF(rrp > 0, {ratio_sql("rrp - current_price", "rrp", 1, 100)}, 0) AS discount_pct, current_price - cost_price AS margin,
    IF(current_price > 0, {ratio_sql("margin", "current_price", 1, 100)}, 0) AS margin_pct,
    material, season, is_active, stock_status, source_system, ingest_date
FROM ({PRODUCT_VERSIONS}) WHERE is_latest"""

MART_DAILY_SALES = f"""
SELECT order_date, brand, brand_tier, order_year, order_month, order_day_of_week, count(*) AS order_count,
    sum(total_amount) AS daily_revenue, sum(net_revenue) AS daily_net_revenue,
    {mean("total_amount")} AS avg_order_value, sum(item_count)::BIGINT AS items_sold,
    count(DISTINCT customer_sk) AS unique_customers
FROM ({FACT_ORDERS}) LEFT JOIN brands USING (brand) GROUP BY ALL"""

MART_REVENUE_BY_BRAND = f"""
SELECT ingest_date, brand, brand_tier, count(DISTINCT order_nk) AS total_orders,
    count(DISTINCT customer_sk) AS unique_customers, sum(total_amount) AS gross_revenue,
    sum(net_revenue) AS net_revenue, sum(discount_amount) AS total_discounts, {mean("total_amount")} AS avg_order_value,
    {ratio_sql("sum(discount_amount)", "sum(total_amount + shipping_cost)", 1, 100)} AS discount_rate_pct,
    sum(item_count)::BIGINT AS total_items_sold
FROM ({FACT_ORDERS}) LEFT JOIN brands USING (brand) GROUP BY ALL"""

MART_CUSTOMER_SEGMENTS = f"""
SELECT brand, customer_segment, gender, country, ingest_date, brand_tier, count(*) AS customer_count,
    count(*) FILTER (is_marketing_opted_in) AS opted_in_count,
    {ratio_sql("count(*) FILTER (is_marketing_opted_in)", "count(*)", 1, 100)} AS opt_in_rate_pct,
    min(registration_date) AS earliest_registration, max(registration_date) AS latest_registration
FROM ({DIM_CUSTOMERS}) LEFT JOIN brands USING (brand) GROUP BY ALL"""

MART_PRODUCT_PERFORMANCE = f"""
SELECT brand, category, subcategory, stock_status, ingest_date, brand_tier, count(DISTINCT product_nk) AS sku_count,
    {mean("current_price")} AS avg_selling_price, {mean("rrp")} AS avg_rrp,
    {mean("margin_pct::DECIMAL(18, 1)", 1)} AS avg_margin_pct,
    {mean("discount_pct::DECIMAL(18, 1)", 1)} AS avg_discount_pct,
    count(*) FILTER (is_active) AS active_skus, count(*) FILTER (NOT is_active) AS inactive_skus
FROM ({DIM_PRODUCTS}) LEFT JOIN brands USING (brand) GROUP BY ALL"""

# Published bank holidays for England and Wales in the years covered by the sample data.
_BANK_HOLIDAYS = """('2025-01-01', '2025-04-18', '2025-04-21', '2025-05-05', '2025-05-26', '2025-08-25', '2025-12-25',
    '2025-12-26', '2026-01-01', '2026-04-03', '2026-04-06', '2026-05-04', '2026-05-25', '2026-08-31', '2026-12-25',
    '2026-12-28')"""

SALES_BY_TRADING_WEEK = f"""
WITH dated AS (SELECT *, order_year - (order_month < 4)::INT AS fiscal_start FROM ({FACT_ORDERS}))
SELECT 'FY' || fiscal_start || '-' || right((fiscal_start + 1)::VARCHAR, 2) AS fiscal_year,
    strftime(order_date, '%G-%V') AS iso_week, brand, count(*) AS order_count, sum(net_revenue) AS net_revenue,
    count(*) FILTER (isodow(order_date) > 5) AS weekend_orders,
    count(*) FILTER (order_date IN {_BANK_HOLIDAYS}) AS bank_holiday_orders,
    count(*) FILTER (order_month IN (11, 12, 1)) AS peak_season_orders
FROM dated GROUP BY ALL"""

PRODUCT_CHANGE_HISTORY = f"""
WITH states AS (
    SELECT * FROM ({PRODUCT_VERSIONS}) WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY brand, product_id, ingest_date ORDER BY row_version) = 1),
marked AS (
    SELECT *, record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY brand, product_id ORDER BY ingest_date)
        AS changed
    FROM states),
counted AS (SELECT *, count_if(changed) OVER (PARTITION BY brand, product_id ORDER BY ingest_date) AS run FROM marked),
runs AS (
    SELECT brand, product_id, run, record_hash, min(ingest_date) AS valid_from, count(*) AS load_days,
        first(current_price ORDER BY ingest_date) AS current_price,
        first(stock_status ORDER BY ingest_date) AS stock_status
    FROM counted GROUP BY ALL)
SELECT brand, product_id, valid_from, coalesce(lead(valid_from) OVER life, {OPEN_END_DATE}) AS valid_to,
    lead(valid_from) OVER life IS NULL AS is_current, record_hash, load_days, current_price, stock_status,
    current_price - lag(current_price) OVER life AS price_change
FROM runs WINDOW life AS (PARTITION BY brand, product_id ORDER BY valid_from)"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE versions AS (
    SELECT brand, customer_id, md5(customer_id || '|' || brand) AS customer_sk, lower({trim_sql("email")}) AS mail,
        {trim_sql("phone")} AS tel
    FROM customer_history WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_sk, 'email' AS kind, mail AS contact FROM versions WHERE mail NOT IN ('', 'none@shop.example')
    UNION SELECT customer_sk, 'phone', tel FROM versions WHERE tel <> ''),
links AS (SELECT a.customer_sk AS one, b.customer_sk AS other FROM contacts a JOIN contacts b USING (kind, contact)),
reach(customer_sk, reached) AS (
    SELECT customer_sk, customer_sk FROM versions
    UNION SELECT customer_sk, other FROM reach JOIN links ON one = reached),
members AS (
    SELECT brand, customer_id, customer_sk, min(reached) AS cluster_sk
    FROM versions JOIN reach USING (customer_sk) GROUP BY ALL)
SELECT *, count(*) OVER cluster AS cluster_accounts, count(DISTINCT brand) OVER cluster AS cluster_brands
FROM members WINDOW cluster AS (PARTITION BY cluster_sk)"""

_DATASETS = load_shop_datasets()


def _drops_sql(dataset: ShopDataset) -> str:
    raw_columns = []
    typed_columns = []
    cast_failures = ["false"]
    for name, data_type in dataset.history.fields:
        key_by_platform = {
            platform: keys[name]
            for platform, keys in dataset.payload_keys.items()
            if name in keys
        }
        when_clauses = [
            f"WHEN '{platform}' THEN {json_value_sql(key)}"
            for platform, key in key_by_platform.items()
        ]
        raw_columns.append(
            f"CASE source_system {' '.join(when_clauses)} END AS raw_{name}"
        )
        cast_by_type = {
            "string": f"raw_{name}",
            "int": parse_integer_sql(f"raw_{name}"),
        }
        typed_columns.append(
            f"{cast_by_type.get(data_type, number(f'raw_{name}', data_type))} AS {name}"
        )
        cast_failures.append(f"(raw_{name} <> '' AND {name} IS NULL)")
    return f"""
    SELECT record_id, feed, subject AS brand, source_system, ingested_at::DATE AS ingest_date, ingested_at,
        {", ".join(typed_columns)},
        CASE WHEN source_system IS NULL THEN 'unknown_brand' WHEN j IS NULL THEN 'unreadable'
            WHEN coalesce({dataset.history.id}, '') = '' THEN 'no_key' WHEN {" OR ".join(cast_failures)} THEN 'bad_number'
            ELSE 'loaded' END AS outcome,
        IF(outcome = 'loaded', {dataset.history.id}, NULL) AS natural_key,
        IF(outcome = 'loaded', {record_hash_sql(dataset.history.content)}, NULL) AS record_hash
    FROM (SELECT feed_records.*, source_system, {json_object_sql("payload")} AS j, {", ".join(raw_columns)}
        FROM feed_records LEFT JOIN brands ON brand = subject WHERE feed = '{dataset.feed}')"""


SHOP_DROP_LOAD = " UNION ALL ".join(
    f"SELECT record_id, feed, brand, source_system, ingest_date, outcome, natural_key, record_hash FROM ({_drops_sql(dataset)})"
    for dataset in _DATASETS.values()
)

_EXPECTED_KEYS = ", ".join(
    f"('{dataset.feed}', '{platform}', {sorted(set(keys.values()))})"
    for dataset in _DATASETS.values()
    for platform, keys in dataset.payload_keys.items()
)

SHOP_SCHEMA_DRIFT = f"""
WITH compared AS (
    SELECT feed, brand, ingest_date, expected, json_keys(j) AS sent,
        unnest(list_distinct(expected || json_keys(j))) AS payload_key
    FROM {readable("shop_orders", "shop_customers", "shop_products")} JOIN brands ON brand = subject
    JOIN (VALUES {_EXPECTED_KEYS}) AS platforms(feed, source_system, expected) USING (feed, source_system))
SELECT feed, brand, payload_key, IF(payload_key IN sent, 'unexpected', 'missing') AS drift, count(*) AS records,
    min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM compared WHERE (payload_key IN sent) <> (payload_key IN expected) GROUP BY ALL"""

ORDERS_INCREMENTAL_MERGE = f"""
WITH states AS (
    SELECT brand, order_id, customer_id, order_timestamp::DATE AS order_date, total_amount, discount_amount, status,
        ingest_date, ingest_ts, NULL::BIGINT AS record_id
    FROM ({ORDER_VERSIONS}) WHERE is_latest
    UNION ALL
    SELECT brand, order_id, customer_id, {parse_date_sql("order_timestamp")}, total_amount, discount_amount, status,
        ingest_date, ingested_at, record_id
    FROM ({_drops_sql(_DATASETS["orders"])}) WHERE outcome = 'loaded')
SELECT brand, order_id AS order_nk, md5(customer_id || '|' || brand) AS customer_sk, order_date, total_amount,
    total_amount - coalesce(discount_amount, 0) AS net_revenue, status, ingest_date,
    CASE WHEN record_id IS NULL THEN 'kept'
        WHEN bool_or(record_id IS NULL) OVER (PARTITION BY brand, order_id) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM states
QUALIFY row_number() OVER (PARTITION BY brand, order_id ORDER BY ingest_date DESC, ingest_ts DESC, record_id DESC) = 1
"""


def _latest_records_sql(table: str, id_column: str) -> str:
    return f"""(SELECT * FROM {table} WHERE {id_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY ingested_at DESC, record_id DESC) = 1)"""


_DELIVERY_TOTALS = f"""
count(DISTINCT session_id) FILTER (session_id <> ''
    AND session_id IN (SELECT {json_value_sql("session_id")} FROM {readable("work_sessions")})) AS total_sessions,
count(delivery_id) AS delivery_count, coalesce(sum(revenue_gbp), 0) AS total_revenue_gbp
FROM {_latest_records_sql("route_deliveries", "delivery_id")}"""

MERCHANT_TRADE_REPORTS = f"""
SELECT 'merchant_pulse' AS report, merchant_id AS entity_id, name, trust_score, NULL AS status,
    NULL AS target_revenue_gbp, NULL AS actual_revenue_gbp, {_DELIVERY_TOTALS}
FULL JOIN {_latest_records_sql("merchant_profiles", "merchant_id")} USING (merchant_id) GROUP BY ALL
UNION ALL SELECT 'trade_flow', route_id, name, NULL, status, target_revenue_gbp, actual_revenue_gbp, {_DELIVERY_TOTALS}
FULL JOIN {_latest_records_sql("trade_routes", "route_id")} USING (route_id) GROUP BY ALL"""
