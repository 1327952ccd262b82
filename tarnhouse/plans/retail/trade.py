"""Merchant and trade route dashboards.

Each delivery belongs to a merchant, a trade route and a work session. Any record may be resent, in which case the latest
version fully replaces the earlier ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tarnhouse.functions.parsing import or_zero
from tarnhouse.operators.combining import skew_aware_join, union_all
from tarnhouse.operators.ranking import latest
from tarnhouse.plans.audit.costs import work_session_analytics
from tarnhouse.plans.model import StoredModel, gold
from tarnhouse.plans.opendata.bronze import create_bronze_table
from tarnhouse.sources.feeds import ARRIVAL_ORDER
from tarnhouse.sources.raw import MERCHANT_PROFILES, ROUTE_DELIVERIES, TRADE_ROUTES

merchant_profiles = create_bronze_table(MERCHANT_PROFILES)
trade_routes = create_bronze_table(TRADE_ROUTES)
route_deliveries = create_bronze_table(ROUTE_DELIVERIES)

_TOTAL_COLUMN_TYPES = {
    "total_sessions": "bigint",
    "delivery_count": "bigint",
    "total_revenue_gbp": "decimal(22,2)",
}
_ROUTE_ATTRIBUTES = ["status", "target_revenue_gbp", "actual_revenue_gbp"]


def _get_latest_records(df: DataFrame, id_col: str) -> DataFrame:
    return latest(df.filter(col(id_col).isNotNull()), [id_col], ARRIVAL_ORDER)


def _aggregate_deliveries(deliveries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate delivery count and revenue by merchant, route and session. Unmatched sessions get a null session ID."""
    totals_df = (
        _get_latest_records(deliveries, "delivery_id")
        .groupBy("merchant_id", "route_id", "session_id")
        .agg(count("*").alias("deliveries"), F.sum("revenue_gbp").alias("revenue_gbp"))
    )
    known_sessions_df = sessions.select(
        "session_id", col("session_id").alias("known_session_id")
    )
    return skew_aware_join(totals_df, known_sessions_df, "session_id").drop(
        "session_id"
    )


delivery_totals = StoredModel(
    "delivery_totals",
    _aggregate_deliveries,
    (route_deliveries, work_session_analytics),
    "odl",
)


def _join_delivery_totals(
    entities_df: DataFrame, deliveries: DataFrame, id_col: str, *attribute_cols: str
) -> DataFrame:
    """Full outer join the latest entity records to their delivery totals. Deliveries with a null ID form one row."""
    totals_df = deliveries.groupBy(id_col).agg(
        count_distinct("known_session_id").alias("total_sessions"),
        F.sum("deliveries").alias("delivery_count"),
        F.sum("revenue_gbp").alias("total_revenue_gbp"),
    )
    total_cols = [
        or_zero(name).cast(data_type).alias(name)
        for name, data_type in _TOTAL_COLUMN_TYPES.items()
    ]
    return (
        _get_latest_records(entities_df, id_col)
        .join(totals_df, id_col, "full")
        .select(id_col, *attribute_cols, *total_cols)
    )


@gold(merchant_profiles, delivery_totals)
def merchant_pulse(profiles: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the trust score and the session, delivery and revenue totals of each merchant, including inactive ones."""
    return _join_delivery_totals(
        profiles, deliveries, "merchant_id", "name", "trust_score"
    )


@gold(trade_routes, delivery_totals)
def trade_flow(routes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each route's target and manually entered revenue alongside its delivery totals."""
    return _join_delivery_totals(
        routes, deliveries, "route_id", "name", *_ROUTE_ATTRIBUTES
    )


def union_reports(merchant_pulse_df: DataFrame, trade_flow_df: DataFrame) -> DataFrame:
    """Union both dashboards, with a `report` column identifying the source of each row."""
    merchants_df = merchant_pulse_df.withColumnRenamed(
        "merchant_id", "entity_id"
    ).withColumn("report", lit(merchant_pulse.name))
    routes_df = trade_flow_df.withColumnRenamed("route_id", "entity_id").withColumn(
        "report", lit(trade_flow.name)
    )
    return union_all([merchants_df, routes_df]).select(
        "report",
        "entity_id",
        "name",
        "trust_score",
        *_ROUTE_ATTRIBUTES,
        *_TOTAL_COLUMN_TYPES
    )
