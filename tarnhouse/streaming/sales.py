"""Streaming aggregation of daily sales from order versions.

Keyed state holds each order's latest version and every order date seen across its versions. Each batch logs its orders'
current contribution to each of those dates, which is null for a date the order has moved from, and then re-aggregates
those dates. Unaffected orders are never looked up, and unaffected dates are never read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    nullif,
    struct,
    trunc,
    when,
)

from tarnhouse.functions.dates import (
    OPEN_END_DATE,
    date_literal,
    is_date_in,
    get_month_starts,
)
from tarnhouse.functions.parsing import parse_date
from tarnhouse.operators.ranking import latest
from tarnhouse.operators.versioning import (
    get_load_order_columns,
    get_record_key_columns,
    with_load_time,
)
from tarnhouse.plans.retail.models import net_revenue
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import ORDER_HISTORY
from tarnhouse.sources.tally import Tally
from tarnhouse.streaming.runner import process_available_batches, with_state_partitions

CONTRIBUTIONS = "odl/order_contributions"
DAILY_TOTALS = "adl/daily_sales_totals"

_ORDER = get_record_key_columns(ORDER_HISTORY)
_TOTALS = """order_date date, brand string, order_count bigint, daily_revenue decimal(22,2),
    daily_net_revenue decimal(22,2)"""


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain daily sales per brand, counting only the latest version of each order, regardless of arrival order."""
    lake = Lake(spark, lake_dir)
    history_df = ORDER_HISTORY.read_stream(
        with_state_partitions(spark, state_partitions), source_dir, files_per_batch
    )
    process_available_batches(
        _build_daily_contributions(history_df),
        lake,
        "sales_by_order",
        _recompute_changed_days,
        "update",
    )
    return lake.table(DAILY_TOTALS).read(_TOTALS)


def _order_partition_date(order_date: Column | str) -> Column:
    return coalesce(order_date, date_literal(OPEN_END_DATE))


def _build_daily_contributions(history_df: DataFrame) -> DataFrame:
    """Return one row per order and `day` seen in any of its versions. `sale` is null except on the latest version's day."""
    versions_df = with_load_time(history_df).withColumn(
        "day", _order_partition_date(parse_date("order_timestamp"))
    )
    sale = struct("day", "total_amount", net_revenue().alias("net"))
    orders_df = versions_df.groupBy(*_ORDER).agg(
        max_by(sale, struct(*get_load_order_columns(ORDER_HISTORY))).alias("sale"),
        collect_set("day").alias("days"),
    )
    order_days_df = orders_df.select(*_ORDER, "sale", explode("days").alias("day"))
    current_sale = when(col("day") == col("sale.day"), col("sale"))
    return order_days_df.withColumns(
        {"sale": current_sale, "month": trunc("day", "month")}
    )


def _recompute_changed_days(
    contributions: DataFrame, batch_id: int, lake: Lake
) -> None:
    log_table = lake.table(CONTRIBUTIONS, "month", clustered=True)
    totals_table = lake.table(DAILY_TOTALS)
    metrics = Tally()
    rebalanced_df = metrics.watch(contributions, days=collect_set("day")).hint(
        "rebalance", "day"
    )
    log_table.append(
        rebalanced_df.sortWithinPartitions("month", "day").withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
    )
    affected_days = metrics.totals()["days"]

    log_df = log_table.read_dates(get_month_starts(affected_days)).filter(
        is_date_in("day", affected_days)
    )
    sales_df = latest(log_df, [*_ORDER, "day"], ["batch_id"]).filter("sale IS NOT NULL")
    recomputed_df = sales_df.groupBy(
        nullif("day", date_literal(OPEN_END_DATE)).alias("order_date"), "brand"
    ).agg(
        count("*").alias("order_count"),
        F.sum("sale.total_amount").cast("decimal(22,2)").alias("daily_revenue"),
        F.sum("sale.net").cast("decimal(22,2)").alias("daily_net_revenue"),
    )
    existing_df = totals_table.read(_TOTALS).withColumn(
        "day", _order_partition_date("order_date")
    )
    totals_table.replace(
        existing_df.filter(~is_date_in("day", affected_days))
        .drop("day")
        .unionByName(recomputed_df)
    )
