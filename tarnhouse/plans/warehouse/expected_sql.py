"""DuckDB reference queries over the raw tables, used by the tests as the expected output of each warehouse job."""

from tarnhouse.operators.expected_sql import check_results_sql
from tarnhouse.plans.marketing import expected_sql as marketing
from tarnhouse.plans.retail import expected_sql as retail
from tarnhouse.plans.warehouse.refresh import load_checks
from tarnhouse.sources.raw import HISTORY_TABLES

_LAYERS = {
    "rdl": {
        "order_versions": retail.ORDER_VERSIONS,
        "customer_versions": retail.CUSTOMER_VERSIONS,
        "product_versions": retail.PRODUCT_VERSIONS,
    },
    "odl": {
        "dim_customers": retail.DIM_CUSTOMERS,
        "dim_products": retail.DIM_PRODUCTS,
        "dim_campaigns": marketing.DIM_CAMPAIGNS,
        "dim_time": "SELECT DATE '2024-01-01' + range::INT AS date_day FROM range(1096)",
        "dim_marketing_channels": "SELECT * FROM range(20)",
        "fact_orders": retail.FACT_ORDERS,
        "fact_meta_insights": marketing.FACT_META_INSIGHTS,
        "fact_google_ads": marketing.FACT_GOOGLE_ADS,
        "fact_tiktok_ads": marketing.FACT_TIKTOK_ADS,
        "fact_web_sessions": marketing.FACT_WEB_SESSIONS,
        "fact_email_engagement": marketing.FACT_EMAIL_ENGAGEMENT,
        "fact_influencer_performance": marketing.FACT_INFLUENCER_PERFORMANCE,
    },
    "adl": {
        "mart_daily_sales": retail.MART_DAILY_SALES,
        "mart_revenue_by_brand": retail.MART_REVENUE_BY_BRAND,
        "mart_customer_segments": retail.MART_CUSTOMER_SEGMENTS,
        "mart_product_performance": retail.MART_PRODUCT_PERFORMANCE,
        "mart_marketing_spend_daily": marketing.MART_MARKETING_SPEND_DAILY,
        "mart_channel_performance": marketing.MART_CHANNEL_PERFORMANCE,
        "mart_campaign_performance": marketing.MART_CAMPAIGN_PERFORMANCE,
        "mart_marketing_roas": marketing.MART_MARKETING_ROAS,
        "mart_funnel_metrics": marketing.MART_FUNNEL_METRICS,
        "mart_marketing_summary": marketing.MART_MARKETING_SUMMARY,
        "mart_email_performance": marketing.MART_EMAIL_PERFORMANCE,
        "mart_influencer_roi": marketing.MART_INFLUENCER_ROI,
    },
}
_MODELS = {"brands": "SELECT * FROM brands"} | _LAYERS["odl"] | _LAYERS["adl"]

WAREHOUSE_DAILY_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, '{layer}' AS layer, IF(layer = 'rdl', 'view', 'table') AS "materialized",
    count(*) AS row_count FROM ({query})"""
    for layer, models in _LAYERS.items()
    for name, query in models.items()
)

WAREHOUSE_EXPORT = f"""
SELECT model, layer, layer || '/' || model || '/2026-07-05' AS folder, row_count, column_count
FROM (
    SELECT 'order_versions', 'rdl', count(*), 20 FROM order_history WHERE ingest_date >= DATE '2026-06-01'
    UNION ALL SELECT 'fact_orders', 'odl', count(*), 22 FROM ({retail.FACT_ORDERS})
    UNION ALL SELECT 'dim_customers', 'odl', count(*), 11 FROM ({retail.DIM_CUSTOMERS})
    UNION ALL SELECT 'mart_daily_sales', 'adl', count(*), 12 FROM ({retail.MART_DAILY_SALES})
) AS exports(model, layer, row_count, column_count)"""

WAREHOUSE_TEST_REPORT = check_results_sql(load_checks(["core"]), _MODELS)

MART_TEST_REPORT = check_results_sql(load_checks(["continuity", "marts"]), _MODELS)

_HISTORIES = " UNION ALL ".join(
    f"""SELECT '{table.dataset}' AS dataset, brand, {table.id} AS natural_key, ingest_date,
    json_array({", ".join(table.content)})::VARCHAR AS content FROM {table.name}"""
    for table in HISTORY_TABLES
)

HISTORY_DUPLICATE_KEYS = f"""
SELECT dataset, brand, natural_key, ingest_date, count(*) AS row_count, count(DISTINCT content) AS distinct_contents,
    count(DISTINCT content) > 1 AS is_conflict
FROM ({_HISTORIES}) WHERE natural_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

HISTORY_LOAD_DIAGNOSTICS = f"""
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, brand, natural_key) AS version_count,
        max(ingest_date) OVER (PARTITION BY dataset, brand) AS last_load
    FROM ({_HISTORIES}))
SELECT dataset, brand, version_count, count(*) // version_count AS records, count(*) AS history_rows,
    count(*) FILTER (natural_key IS NULL) AS null_key_rows, max(ingest_date) AS latest_ingest_date,
    DATE '2026-07-05' - max(last_load) AS brand_days_behind
FROM loads GROUP BY dataset, brand, version_count"""

DATE_GAP_REPORT = f"""
WITH dates(model, brand, seen) AS (
    SELECT 'order_history', brand, ingest_date FROM order_history
    UNION SELECT 'customer_history', brand, ingest_date FROM customer_history
    UNION SELECT 'product_history', brand, ingest_date FROM product_history
    UNION SELECT 'ad_reports', brand, date_nk FROM ad_reports
    UNION SELECT 'web_sessions', brand, date_nk FROM web_sessions
    UNION SELECT 'fact_orders', brand, order_date FROM ({retail.FACT_ORDERS}) WHERE order_date IS NOT NULL)
SELECT model, brand, seen + 1 AS gap_start, lead(seen) OVER (PARTITION BY model, brand ORDER BY seen) - 1 AS gap_end,
    gap_end - seen AS missing_days, count(*) OVER (PARTITION BY model, brand) AS days_covered
FROM dates QUALIFY missing_days > 0"""

ORPHAN_ORDERS = f"""
SELECT brand, customer_id,
    IF(EXISTS (FROM customer_history h WHERE h.brand = o.brand AND h.customer_id = o.customer_id),
        'merged_by_email', 'never_loaded') AS cause,
    count(*) AS orphan_orders, sum(total_amount) AS orphan_revenue
FROM ({retail.ORDER_VERSIONS}) o
WHERE is_latest AND customer_id IS NOT NULL
    AND NOT EXISTS (FROM ({retail.DIM_CUSTOMERS}) c WHERE c.brand = o.brand AND c.customer_nk = o.customer_id)
GROUP BY brand, customer_id"""

AD_RESTATEMENT_REPORT = """
WITH deliveries AS (
    SELECT *, row_number() OVER (same_line ORDER BY ingest_date DESC, spend DESC) AS age,
        count(DISTINCT spend) OVER same_line AS amounts
    FROM ad_reports
    WINDOW same_line AS (
        PARTITION BY date_nk, brand, platform, account_id, campaign_id, ad_id, publisher_platform, device))
SELECT date_trunc('month', date_nk)::DATE AS month_start, brand, platform, count(*) FILTER (age = 1) AS lines,
    count(*) FILTER (age = 2) AS repeated_lines, count(*) FILTER (age = 1 AND amounts > 1) AS restated_lines,
    coalesce(sum(spend) FILTER (age = 1), 0) AS settled_spend,
    coalesce(sum(spend) FILTER (age > 1), 0) AS overcounted_spend
FROM deliveries GROUP BY ALL"""


def _brand_tests_sql(model: str, history_table: str, id_col: str) -> str:
    key_counts_sql = f"""(SELECT brand, {id_col}, ingest_date, count(*) AS copies FROM {history_table} GROUP BY ALL)
        FULL JOIN brands USING (brand) GROUP BY ALL"""
    return f"""
    SELECT '{model}', brand, 'no_duplicate_{id_col}', 'error', sum(copies), count({id_col}) FILTER (copies > 1)
    FROM {key_counts_sql} UNION ALL SELECT '{model}', brand, 'no_missing_ingest_date', 'warning', sum(copies),
        max(ingest_date) - min(ingest_date) + 1 - count(DISTINCT ingest_date) FROM {key_counts_sql}"""


RAW_LAYER_TEST_REPORT = f"""
SELECT model, brand, test, severity, coalesce(tested, 0)::BIGINT AS rows_tested, coalesce(failed, 0) AS failures,
    IF(failed > 0, 'fail', 'pass') AS status
FROM ({_brand_tests_sql("order_versions", "order_history", "order_id")}
    UNION ALL {_brand_tests_sql("customer_versions", "customer_history", "customer_id")}
    UNION ALL {_brand_tests_sql("product_versions", "product_history", "product_id")}
    UNION ALL SELECT 'fact_orders', NULL, 'no_missing_order_date', 'warning', count(*),
        max(order_date) - min(order_date) + 1 - count(DISTINCT order_date) FROM ({retail.FACT_ORDERS})
) AS results(model, brand, test, severity, tested, failed)"""
