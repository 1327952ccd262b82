"""Retail job entry points. Each reads the raw tables in `source_dir` and writes to the lake in `lake_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, trunc, when

from tarnhouse.functions.dates import is_date_in
from tarnhouse.operators.combining import union_all
from tarnhouse.operators.upsert import upsert
from tarnhouse.operators.versioning import (
    get_latest_versions,
    get_load_order_columns,
    with_load_time,
)
from tarnhouse.plans.retail import drops, identity, models, trade
from tarnhouse.plans.run import Run
from tarnhouse.plans.warehouse.refresh import register_raw_view, refresh_model
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.raw import BRANDS, FEED_RECORDS, ORDER_HISTORY
from tarnhouse.sources.scratch import materialise, materialise_with_dates
from tarnhouse.sources.tables import Table


def shop_drop_load(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    spec_path: str | None = None,
) -> DataFrame:
    """Load new shop drops from all platforms into the history tables, and return the log of every drop's outcome.

    The log retains the payloads of rejected drops. It is written last, and each history table skips drops it already
    contains, so reruns and restarts are idempotent. Drops from an unknown brand are loaded once it is registered.
    Only files that have landed since the last run are read, unless the brands or datasets have changed.
    """
    run = Run(spark, source_dir, lake_dir)
    load_log = run.lake.table("rdl/shop_drop_log")
    datasets = drops.load_shop_datasets(spec_path).values()
    brands = run.rows(BRANDS)
    records, checkpoint = _read_new_drops(
        run, load_log, [dataset.feed for dataset in datasets]
    )
    date_filter = lit(True)
    if load_log.exists():
        records, ingest_dates = materialise_with_dates(
            records.withColumn("day", col("ingested_at").cast("date")), "day"
        )
        date_filter = is_date_in("ingest_date", ingest_dates)
        processed_df = drops.filter_final_outcomes(
            load_log.read().filter(date_filter), brands
        )
        records = materialise(records.join(processed_df, "record_id", "left_anti"))

    def load_dataset(dataset: drops.ShopDataset) -> DataFrame:
        conformed_df = materialise(drops.conform_drops(records, brands, dataset))
        run.loaded_drops(dataset.history).append_new(
            drops.get_accepted_rows(conformed_df), ["record_id"], among=date_filter
        )
        return conformed_df.select(*drops.LOG_COLUMNS, "rejected_payload")

    load_log.append(
        union_all(run_in_parallel(spark, load_dataset, datasets)), **checkpoint
    )
    return drops.filter_final_outcomes(load_log.read(), brands).select(
        drops.LOG_COLUMNS
    )


def shop_schema_drift(
    spark: SparkSession, source_dir: str, spec_path: str | None = None
) -> DataFrame:
    """Report added, renamed and removed fields in shop drops, before they show up as nulls in the models."""
    feed_records = FEED_RECORDS.read(spark, source_dir)
    brands = BRANDS.read(spark, source_dir)
    return drops.detect_schema_drift(
        feed_records, brands, drops.load_shop_datasets(spec_path)
    )


def order_versions(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Register the view `rdl_order_versions`: all versions of each order, numbered newest first."""
    return register_raw_view(Run(spark, source_dir, lake_dir), models.order_versions)


def customer_versions(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Register the view `rdl_customer_versions`: all versions of each account, numbered newest first."""
    return register_raw_view(Run(spark, source_dir, lake_dir), models.customer_versions)


def product_versions(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Register the view `rdl_product_versions`: all versions of each product, numbered newest first."""
    return register_raw_view(Run(spark, source_dir, lake_dir), models.product_versions)


def fact_orders(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replace and test `odl.fact_orders`: the current state of every order of every brand."""
    return refresh_model(Run(spark, source_dir, lake_dir), models.fact_orders)


def dim_customers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild and test `odl.dim_customers`: one customer per email address across all brands."""
    return refresh_model(Run(spark, source_dir, lake_dir), models.dim_customers)


def dim_products(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild and test `odl.dim_products`: each brand's current product catalogue, with discounts and margins."""
    return refresh_model(Run(spark, source_dir, lake_dir), models.dim_products)


def mart_daily_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replace `adl.mart_daily_sales`: orders, revenue, items and customers per day and brand."""
    return refresh_model(Run(spark, source_dir, lake_dir), models.mart_daily_sales)


def mart_revenue_by_brand(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild `adl.mart_revenue_by_brand`: revenue and discounts per ingest date and brand."""
    return refresh_model(Run(spark, source_dir, lake_dir), models.mart_revenue_by_brand)


def mart_customer_segments(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild `adl.mart_customer_segments`: customer and marketing opt-in counts per segment."""
    return refresh_model(
        Run(spark, source_dir, lake_dir), models.mart_customer_segments
    )


def mart_product_performance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild `adl.mart_product_performance`: SKU counts, prices and margins per category and stock status."""
    return refresh_model(
        Run(spark, source_dir, lake_dir), models.mart_product_performance
    )


def sales_by_trading_week(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report sales per brand, fiscal year and ISO week, with weekend, bank holiday and peak season order counts."""
    return Run(spark, source_dir, lake_dir).rows(models.sales_by_trading_week)


def product_change_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each product's change history and price deltas, ignoring daily full reloads that changed nothing."""
    return Run(spark, source_dir, lake_dir).rows(models.product_change_history)


def customer_identity_clusters(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster accounts by directly or transitively shared emails and phones, finding links exact email matching misses."""
    return Run(spark, source_dir, lake_dir).rows(identity.customer_identity_clusters)


def orders_incremental_merge(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert order drops into an order fact table between daily builds, and return each order with its merge action.

    The first run bootstraps the table from the history; later runs process only newly landed history and drops.
    Each row stores its load time, so a late-arriving older drop never overwrites a newer version. Only the
    `ingest_month` partitions that change are rewritten.
    """
    run = Run(spark, source_dir, lake_dir)
    target = run.lake.table("odl/fact_orders_live", partition_by="ingest_month")
    history, history_bookmark = run.new_rows(
        ORDER_HISTORY, target.notes().get("history_bookmark")
    )
    orders_dataset = drops.load_shop_datasets()["orders"]
    records, checkpoint = _read_new_drops(run, target, [orders_dataset.feed])

    versions = get_latest_versions(history, ORDER_HISTORY).withColumn(
        "record_id", lit(None).cast("bigint")
    )
    updates = _build_incremental_facts(
        with_load_time(
            drops.get_accepted_rows(
                drops.conform_drops(records, run.rows(BRANDS), orders_dataset)
            )
        )
    )
    if target.exists():
        updates = updates.unionByName(_build_incremental_facts(versions))
    else:
        target.replace(
            _build_incremental_facts(versions), history_bookmark=history_bookmark
        )
    checkpoint["history_bookmark"] = history_bookmark
    upsert(
        target,
        updates,
        ["order"],
        ["newness"],
        ever_true=["in_history"],
        keys_move=True,
        **checkpoint
    )

    is_from_drop = col("newness.record_id").isNotNull()
    merge_action = (
        when(~col("in_history"), "inserted")
        .when(is_from_drop, "updated")
        .otherwise("kept")
    )
    output_columns = [
        "brand",
        "order_nk",
        "customer_sk",
        "order_date",
        "total_amount",
        "net_revenue",
        "status",
        "ingest_date",
    ]
    return target.read().select(*output_columns, merge_action.alias("merge_action"))


def merchant_trade_reports(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish `adl/merchant_pulse` and `adl/trade_flow`: the same deliveries and revenue, by merchant and by route."""
    run = Run(spark, source_dir, lake_dir)
    run.ensure_stored(trade.delivery_totals)
    return trade.union_reports(
        *run_in_parallel(spark, run.publish, [trade.merchant_pulse, trade.trade_flow])
    )


def _read_new_drops(
    run: Run, target: Table, feeds: list[str]
) -> tuple[DataFrame, dict]:
    """Return the feed records that `target` has not yet processed, and the checkpoint to store with it.

    A change to the brands or feeds resets the bookmark, since a new brand may make rejected records loadable.
    """
    metadata = target.notes()
    registry_signature = [run.signature(BRANDS), *feeds]
    records, bookmark = run.new_rows(
        FEED_RECORDS,
        (
            metadata.get("bookmark")
            if metadata.get("registry") == registry_signature
            else None
        ),
    )
    return records.filter(col("feed").isin(feeds)), {
        "bookmark": bookmark,
        "registry": registry_signature,
    }


def _build_incremental_facts(versions: DataFrame) -> DataFrame:
    """Build order facts with a `newness` sort key. On a tie, drops (which have a `record_id`) outrank history rows."""
    ingest_date, ingest_time, *tiebreakers = get_load_order_columns(ORDER_HISTORY)
    sequenced_df = versions.withColumn(
        "newness", struct(ingest_date, ingest_time, "record_id", *tiebreakers)
    )
    return models.build_order_facts(sequenced_df, "newness").withColumns(
        {
            # Wrapping the join key in a struct makes it null-safe, so null order IDs still match.
            "order": struct("brand", "order_nk"),
            "in_history": col("newness.record_id").isNull(),
            "ingest_month": trunc("ingest_date", "month"),
        }
    )
