"""Version views, star schema and sales marts built from the shop history tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    month,
    when,
    year,
)

from tarnhouse.functions.dates import day_of_week, fiscal_year_label, iso_week_label
from tarnhouse.functions.keys import record_hash, surrogate_key
from tarnhouse.functions.parsing import (
    null_to_false,
    or_zero,
    parse_date,
    parse_flag,
    parse_time,
)
from tarnhouse.functions.ratios import exact_mean, percentage
from tarnhouse.operators.ranking import first_per_key, latest
from tarnhouse.operators.slowly_changing import build_validity_periods
from tarnhouse.operators.versioning import (
    get_latest_versions,
    get_load_order_columns,
    add_version_columns,
    get_record_key_columns,
    with_load_time,
)
from tarnhouse.plans import calendars
from tarnhouse.plans.model import view
from tarnhouse.plans.warehouse.storage import conformed, mart, add_brand_tier
from tarnhouse.sources.raw import (
    BRANDS,
    CUSTOMER_HISTORY,
    ORDER_HISTORY,
    PRODUCT_HISTORY,
    HistoryTable,
)

# The hosted platform records consent with exactly these values; anything else means not opted in.
HOSTED_CONSENT_VALUES = ("true", "True", "1", "yes")


def _build_versions(history: DataFrame, table: HistoryTable) -> DataFrame:
    return add_version_columns(history, table).select(
        "brand",
        table.id,
        "row_version",
        *table.content[1:],
        "source_system",
        "ingest_date",
        "ingest_ts",
        "is_latest",
        "version_count",
        "record_hash",
    )


def _cast_account_fields(accounts: DataFrame) -> DataFrame:
    hosted_consent = null_to_false(col("is_subscribed").isin(*HOSTED_CONSENT_VALUES))
    consent = when(col("source_system") == "hosted", hosted_consent).otherwise(
        parse_flag("is_subscribed")
    )
    typed_df = accounts.withColumns(
        {"signup_date": parse_date("signup_date"), "is_subscribed": consent}
    )
    return typed_df.withColumnsRenamed(
        {"signup_date": "registration_date", "is_subscribed": "is_marketing_opted_in"}
    )


def net_revenue() -> Column:
    """Return the order total minus its discount, treating a null discount as zero."""
    return (col("total_amount") - or_zero("discount_amount")).cast("decimal(13,2)")


@view(ORDER_HISTORY)
def order_versions(history: DataFrame) -> DataFrame:
    """Return all loaded versions of each order."""
    return _build_versions(history, ORDER_HISTORY).withColumn(
        "order_timestamp", parse_time("order_timestamp")
    )


@view(CUSTOMER_HISTORY)
def customer_versions(history: DataFrame) -> DataFrame:
    """Return all loaded versions of each customer account."""
    return _cast_account_fields(_build_versions(history, CUSTOMER_HISTORY))


@view(PRODUCT_HISTORY)
def product_versions(history: DataFrame) -> DataFrame:
    """Return all loaded versions of each product."""
    return _build_versions(history, PRODUCT_HISTORY).withColumn(
        "is_active", parse_flag("is_active")
    )


def build_order_facts(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Project order versions onto the order fact schema, followed by `extra_columns`."""
    parsed_df = orders.withColumn("order_timestamp", parse_time("order_timestamp"))
    order_date = col("order_timestamp").cast("date")
    return parsed_df.select(
        "brand",
        col("order_id").alias("order_nk"),
        surrogate_key("order_id", "brand").alias("order_sk"),
        surrogate_key("customer_id", "brand").alias("customer_sk"),
        "order_timestamp",
        order_date.alias("order_date"),
        year(order_date).alias("order_year"),
        month(order_date).alias("order_month"),
        day_of_week(order_date).alias("order_day_of_week"),
        "total_amount",
        "discount_amount",
        "shipping_cost",
        (col("total_amount") + col("shipping_cost")).alias("gross_revenue"),
        net_revenue().alias("net_revenue"),
        "status",
        "payment_method",
        "promo_code",
        "delivery_method",
        "fulfilment_centre",
        "item_count",
        "source_system",
        "ingest_date",
        *extra_columns,
    )


@conformed(BRANDS)
def map_brand(brands: DataFrame) -> DataFrame:
    """Publish the brand registry so that SQL users can join to it like the models do."""
    return brands


@conformed(ORDER_HISTORY)
def fact_orders(history: DataFrame) -> DataFrame:
    """Return one row per brand and order, from its latest version, regardless of status."""
    return build_order_facts(get_latest_versions(history, ORDER_HISTORY))


@conformed(CUSTOMER_HISTORY)
def dim_customers(history: DataFrame) -> DataFrame:
    """Deduplicate accounts by exact email address across all brands, keeping the most recently registered."""
    accounts = _cast_account_fields(get_latest_versions(history, CUSTOMER_HISTORY))
    dedup_order = [
        desc_nulls_last("registration_date"),
        desc("ingest_date"),
        asc("brand"),
        asc_nulls_last("customer_id"),
    ]
    return first_per_key(accounts, ["email"], dedup_order).select(
        "brand",
        col("customer_id").alias("customer_nk"),
        surrogate_key("customer_id", "brand").alias("customer_sk"),
        "email",
        "first_name",
        "last_name",
        "phone",
        "city",
        "country",
        "customer_segment",
        "registration_date",
        "gender",
        "is_marketing_opted_in",
        "source_system",
        "ingest_date",
    )


@conformed(PRODUCT_HISTORY)
def dim_products(history: DataFrame) -> DataFrame:
    """Return one row per brand and product, from its latest version, with its list price discount and margin."""
    price = col("current_price")
    list_price = col("rrp")
    margin = price - col("cost_price")
    return get_latest_versions(history, PRODUCT_HISTORY).select(
        "brand",
        col("product_id").alias("product_nk"),
        surrogate_key("product_id", "brand").alias("product_sk"),
        "product_name",
        "colour",
        "category",
        "subcategory",
        "current_price",
        "cost_price",
        "rrp",
        when(list_price > 0, percentage(list_price - price, list_price, 1))
        .otherwise(0.0)
        .alias("discount_pct"),
        margin.alias("margin"),
        when(price > 0, percentage(margin, price, 1))
        .otherwise(0.0)
        .alias("margin_pct"),
        "material",
        "season",
        parse_flag("is_active").alias("is_active"),
        "stock_status",
        "source_system",
        "ingest_date",
    )


def _aggregate_with_brand_tier(
    df: DataFrame, brands: DataFrame, grain: list[str], **measures: Column
) -> DataFrame:
    """Aggregate `measures` by `grain`, then join the brand tier, so it is looked up per group rather than per row."""
    aggregated_df = df.groupBy(*grain).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return add_brand_tier(aggregated_df, brands).select(*grain, "brand_tier", *measures)


@mart(fact_orders, BRANDS)
def mart_daily_sales(orders: DataFrame, brands: DataFrame) -> DataFrame:
    """Aggregate sales by order date and brand. Orders without a valid timestamp are grouped under a null date."""
    return _aggregate_with_brand_tier(
        orders,
        brands,
        ["order_date", "brand"],
        order_year=year("order_date"),
        order_month=month("order_date"),
        order_day_of_week=day_of_week("order_date"),
        order_count=count("*"),
        daily_revenue=F.sum("total_amount"),
        daily_net_revenue=F.sum("net_revenue").cast("decimal(22,2)"),
        avg_order_value=exact_mean("total_amount"),
        items_sold=F.sum("item_count"),
        unique_customers=count_distinct("customer_sk"),
    )


@mart(fact_orders, BRANDS)
def mart_revenue_by_brand(orders: DataFrame, brands: DataFrame) -> DataFrame:
    """Aggregate revenue by ingest date and brand. Revenue excludes shipping; the discount rate's base includes it."""
    return _aggregate_with_brand_tier(
        orders,
        brands,
        ["ingest_date", "brand"],
        # The fact table has one row per order, so a distinct count is unnecessary.
        total_orders=count("order_nk"),
        unique_customers=count_distinct("customer_sk"),
        gross_revenue=F.sum("total_amount"),
        net_revenue=F.sum("net_revenue").cast("decimal(22,2)"),
        total_discounts=F.sum("discount_amount"),
        avg_order_value=exact_mean("total_amount"),
        discount_rate_pct=percentage(
            F.sum("discount_amount"), F.sum("gross_revenue"), 1
        ),
        total_items_sold=F.sum("item_count"),
    )


@mart(dim_customers, BRANDS)
def mart_customer_segments(customers: DataFrame, brands: DataFrame) -> DataFrame:
    """Count customers and marketing opt-ins by brand, segment, gender, country and ingest date."""
    opted_in_count = count_if("is_marketing_opted_in")
    return _aggregate_with_brand_tier(
        customers,
        brands,
        ["brand", "customer_segment", "gender", "country", "ingest_date"],
        customer_count=count("*"),
        opted_in_count=opted_in_count,
        opt_in_rate_pct=percentage(opted_in_count, count("*"), 1),
        earliest_registration=F.min("registration_date"),
        latest_registration=F.max("registration_date"),
    )


@mart(dim_products, BRANDS)
def mart_product_performance(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Aggregate SKU counts, prices and margins by brand, category, subcategory, stock status and ingest date."""
    return _aggregate_with_brand_tier(
        products,
        brands,
        ["brand", "category", "subcategory", "stock_status", "ingest_date"],
        sku_count=count("product_nk"),
        avg_selling_price=exact_mean("current_price"),
        avg_rrp=exact_mean("rrp"),
        avg_margin_pct=exact_mean(col("margin_pct").cast("decimal(18,1)"), 1),
        avg_discount_pct=exact_mean(col("discount_pct").cast("decimal(18,1)"), 1),
        active_skus=count_if("is_active"),
        inactive_skus=count_if(~col("is_active")),
    )


@view(PRODUCT_HISTORY)
def product_change_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a product's daily snapshots were unchanged."""
    key_columns = get_record_key_columns(PRODUCT_HISTORY)
    versions = with_load_time(history.filter(col("product_id").isNotNull()))
    daily_snapshots = latest(
        versions, [*key_columns, "ingest_date"], get_load_order_columns(PRODUCT_HISTORY)
    ).select(
        *key_columns,
        "ingest_date",
        "current_price",
        "stock_status",
        record_hash(*PRODUCT_HISTORY.content).alias("record_hash"),
    )
    previous_price = lag("current_price").over(
        Window.partitionBy(*key_columns).orderBy("valid_from")
    )
    return build_validity_periods(
        daily_snapshots, key_columns, ["record_hash"], "ingest_date"
    ).select(
        "brand",
        "product_id",
        "valid_from",
        "valid_to",
        "is_current",
        "record_hash",
        "load_days",
        "current_price",
        "stock_status",
        (col("current_price") - previous_price).alias("price_change"),
    )


@view(fact_orders)
def sales_by_trading_week(orders: DataFrame) -> DataFrame:
    """Aggregate sales by fiscal year, ISO week and brand.

    A week that spans a fiscal year boundary is split in two. Undated orders are grouped under a null week.
    """
    order_date = col("order_date")
    daily_sales = orders.groupBy(order_date, "brand").agg(
        count("*").alias("orders"), F.sum("net_revenue").alias("net_revenue")
    )

    def count_orders_where(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("orders"))))

    week_columns = fiscal_year_label(order_date).alias("fiscal_year"), when(
        order_date.isNotNull(), iso_week_label(order_date)
    ).alias("iso_week")
    return daily_sales.groupBy(*week_columns, "brand").agg(
        F.sum("orders").alias("order_count"),
        F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        count_orders_where(calendars.is_weekend(order_date)).alias("weekend_orders"),
        count_orders_where(calendars.is_bank_holiday(order_date)).alias(
            "bank_holiday_orders"
        ),
        count_orders_where(calendars.is_peak_season(order_date)).alias(
            "peak_season_orders"
        ),
    )
