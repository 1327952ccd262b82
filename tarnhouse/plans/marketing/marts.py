"""Marketing data marts.

Each fact table is aggregated to the mart's grain before it is joined to another. Joins and window functions therefore
process one row per day, brand and channel, regardless of the number of underlying ad rows or sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    trunc,
    when,
)

from tarnhouse.functions.dates import day_of_week, year_month_columns
from tarnhouse.functions.parsing import null_to_empty, or_zero
from tarnhouse.functions.ratios import exact_mean, growth_percentage, percentage, ratio
from tarnhouse.operators.combining import union_all
from tarnhouse.plans.marketing import facts
from tarnhouse.plans.marketing.lookups import (
    EMAIL,
    GOOGLE,
    INFLUENCER,
    META,
    PAID_TRAFFIC,
    TIKTOK,
)
from tarnhouse.plans.model import view
from tarnhouse.plans.warehouse.storage import mart

MONEY_TOTAL_TYPE = "decimal(22,2)"

CHANNEL_DAY_GRAIN = ["date_nk", "brand", "channel"]
CHANNEL_TYPE_DAY_GRAIN = [*CHANNEL_DAY_GRAIN, "channel_type"]
BRAND_MONTH_GRAIN = ["month_start", "brand"]
CAMPAIGN_COLUMNS = ["campaign_name", "campaign_type", "objective"]

# Measures common to all channels, with their data types. A measure that a channel does not report defaults to 0.
MEASURES = {
    "spend": MONEY_TOTAL_TYPE,
    "impressions": "bigint",
    "clicks": "bigint",
    "reach": "bigint",
    "conversions": "bigint",
    "revenue": MONEY_TOTAL_TYPE,
    "sessions": "bigint",
}
DELIVERY_MEASURES = ["spend", "impressions", "clicks", "reach"]

AD_FACTS = (facts.fact_meta_insights, facts.fact_google_ads, facts.fact_tiktok_ads)


def _aggregate_daily(
    fact_df: DataFrame,
    channel: str,
    channel_type: str,
    *extra_keys: str,
    **aggs: Column,
) -> DataFrame:
    """Aggregate a fact table to the common channel schema: `MEASURES` per day, brand and `extra_keys`."""
    measures = [
        aggs.get(name, lit(0)).cast(data_type).alias(name)
        for name, data_type in MEASURES.items()
    ]
    daily_df = fact_df.groupBy("date_nk", "brand", "brand_tier", *extra_keys).agg(
        *measures
    )
    return daily_df.withColumns(
        {"channel": lit(channel), "channel_type": lit(channel_type)}
    )


def _aggregate_ads_daily(
    meta: DataFrame, google: DataFrame, tiktok: DataFrame, *extra_keys: str
) -> DataFrame:
    """Union the three ad platforms in the common channel schema and compute daily totals in a single aggregation."""
    grain = ["date_nk", "brand", "brand_tier", *extra_keys, "channel", "channel_type"]

    def conform_schema(
        fact_df: DataFrame, channel: str, channel_type: str, **source_cols: str
    ) -> DataFrame:
        source_cols |= {
            "spend": "spend",
            "impressions": "impressions",
            "clicks": "ad_clicks",
        }
        measures = [
            (col(source_cols[name]) if name in source_cols else lit(0)).alias(name)
            for name in MEASURES
        ]
        channel_df = fact_df.withColumns(
            {"channel": lit(channel), "channel_type": lit(channel_type)}
        )
        return channel_df.select(*grain, *measures)

    platform_dfs = [
        conform_schema(meta, META, "Paid Social", reach="reach"),
        conform_schema(
            google,
            GOOGLE,
            "Paid Search",
            conversions="conversions",
            revenue="conversions_value",
        ),
        conform_schema(
            tiktok, TIKTOK, "Paid Social", reach="reach", conversions="conversions"
        ),
    ]
    aggs = {name: F.sum(name) for name in MEASURES} | {
        "conversions": facts.round_to_integer(F.sum("conversions"))
    }
    grouped = union_all(platform_dfs).groupBy(*grain)
    return grouped.agg(
        *[
            aggs[name].cast(data_type).alias(name)
            for name, data_type in MEASURES.items()
        ]
    )


def _aggregate_influencer_daily(posts: DataFrame, channel_type: str) -> DataFrame:
    return _aggregate_daily(
        posts,
        INFLUENCER,
        channel_type,
        spend=F.sum("cost"),
        impressions=F.sum("impressions"),
        clicks=F.sum("link_clicks"),
        reach=F.sum("reach"),
        conversions=F.sum("conversions"),
        revenue=F.sum("revenue_attributed"),
    )


def _unit_cost_metrics() -> list[Column]:
    return [
        ratio("spend", "impressions", per=1000).alias("cpm"),
        ratio("spend", "clicks").alias("cpc"),
        percentage("clicks", "impressions", 4).alias("ctr"),
    ]


def _conversion_metrics() -> list[Column]:
    return [
        percentage("conversions", "clicks").alias("conversion_rate"),
        ratio("spend", "conversions").alias("cost_per_conversion"),
        ratio("revenue", "spend").alias("roas"),
    ]


def _filter_paid_visits(sessions: DataFrame) -> DataFrame:
    paid_df = sessions.filter(col("traffic_source_l1").isin(*PAID_TRAFFIC))
    return paid_df.withColumnsRenamed(
        {"traffic_source_l1": "channel_type", "traffic_source_l2": "channel"}
    )


def _aggregate_site_conversions(
    sessions: DataFrame, grain: list[str], **distinct_cols: str
) -> DataFrame:
    """Aggregate revenue, orders, distinct sessions (total and converting) and `distinct_cols` counts per `grain`.

    Pre-aggregating by session key and by each value of `distinct_cols` computes all distinct counts with one scan and
    one large shuffle, and avoids skew from large groups.
    """
    exploded_keys = posexplode(array("session_nk", *distinct_cols.values())).alias(
        "kind", "value"
    )
    is_session = col("kind") == 0
    value = col("value")
    preaggregated_df = (
        sessions.select("*", exploded_keys)
        .groupBy(*grain, "kind", "value")
        .agg(
            F.sum(when(is_session, col("revenue"))).alias("revenue"),
            F.sum(when(is_session, col("transactions"))).alias("orders"),
            bool_or(is_session & (col("transactions") > 0)).alias("converted"),
        )
    )
    return preaggregated_df.groupBy(*grain).agg(
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        F.sum("orders").alias("orders"),
        count(when(is_session, value)).alias("sessions"),
        count(when(col("converted"), value)).alias("converting_sessions"),
        *[
            count(when(col("kind") == pos, value)).alias(name)
            for pos, name in enumerate(distinct_cols, 1)
        ],
    )


@view(*AD_FACTS)
def paid_media_daily(
    meta: DataFrame, google: DataFrame, tiktok: DataFrame
) -> DataFrame:
    """Meta, Google and TikTok ad measures per day, brand and platform."""
    return _aggregate_ads_daily(meta, google, tiktok)


@view(facts.fact_web_sessions)
def site_traffic_daily(sessions: DataFrame) -> DataFrame:
    """Session totals per day, brand and paid traffic source. All other traffic is grouped under a null source."""
    is_paid = col("traffic_source_l1").isin(*PAID_TRAFFIC)
    source_cols = {
        name: when(is_paid, col(name))
        for name in ("traffic_source_l1", "traffic_source_l2")
    }
    return (
        sessions.withColumns(source_cols)
        .groupBy("date_nk", "brand", "brand_tier", *source_cols)
        .agg(
            count("*").alias("sessions"),
            count_if("is_engaged_session").alias("engaged_sessions"),
            *[
                F.sum(name).alias(name)
                for name in ("add_to_carts", "checkouts", "transactions", "revenue")
            ],
        )
    )


@mart(paid_media_daily, facts.fact_email_engagement, facts.fact_influencer_performance)
def mart_marketing_spend_daily(
    paid_media: DataFrame, mailings: DataFrame, posts: DataFrame
) -> DataFrame:
    """Daily spend and delivery per brand for five channels. Rolling averages are row-based and skip missing days."""
    email_df = _aggregate_daily(
        mailings, EMAIL, EMAIL, clicks=F.sum("clicked"), reach=F.sum("delivered")
    )
    window = Window.partitionBy("brand", "channel").orderBy("date_nk")
    return union_all(
        [paid_media, email_df, _aggregate_influencer_daily(posts, INFLUENCER)]
    ).select(
        *CHANNEL_DAY_GRAIN,
        *year_month_columns("date_nk"),
        day_of_week("date_nk").alias("day_of_week"),
        "brand_tier",
        "channel_type",
        *DELIVERY_MEASURES,
        *_unit_cost_metrics(),
        exact_mean("spend", over=window.rowsBetween(-6, 0)).alias("spend_7d_avg"),
        exact_mean("spend", over=window.rowsBetween(-27, 0)).alias("spend_28d_avg"),
    )


@mart(
    paid_media_daily,
    facts.fact_email_engagement,
    facts.fact_influencer_performance,
    site_traffic_daily,
)
def mart_channel_performance(
    paid_media: DataFrame, mailings: DataFrame, posts: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Common measures per day and brand for paid, owned and earned channels and for overall site traffic."""
    email_df = _aggregate_daily(
        mailings,
        EMAIL,
        "Owned",
        impressions=F.sum("delivered"),
        clicks=F.sum("clicked"),
        reach=F.sum("delivered"),
        conversions=F.sum("converted"),
        revenue=F.sum("revenue"),
    )
    site_df = _aggregate_daily(
        traffic,
        "Website (GA4)",
        "All Traffic",
        conversions=F.sum("transactions"),
        revenue=F.sum("revenue"),
        sessions=F.sum("sessions"),
    )
    return union_all(
        [paid_media, email_df, _aggregate_influencer_daily(posts, "Earned"), site_df]
    ).select(
        *CHANNEL_DAY_GRAIN,
        *year_month_columns("date_nk"),
        "brand_tier",
        "channel_type",
        *MEASURES,
        *_unit_cost_metrics(),
        *_conversion_metrics(),
    )


@mart(*AD_FACTS)
def mart_campaign_performance(
    meta: DataFrame, google: DataFrame, tiktok: DataFrame
) -> DataFrame:
    """Daily performance per campaign, using the campaign name as of each day."""
    google = google.withColumnsRenamed(
        {"channel_group": "campaign_type", "channel_type": "objective"}
    )
    tiktok = tiktok.withColumn("campaign_type", lit("TikTok"))
    return _aggregate_ads_daily(meta, google, tiktok, *CAMPAIGN_COLUMNS).select(
        *CHANNEL_DAY_GRAIN,
        *CAMPAIGN_COLUMNS,
        *year_month_columns("date_nk"),
        "brand_tier",
        *DELIVERY_MEASURES,
        "conversions",
        col("revenue").alias("conversions_value"),
        *_unit_cost_metrics(),
        *_conversion_metrics(),
    )


@mart(paid_media_daily, facts.fact_web_sessions)
def mart_marketing_roas(paid_media: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ad spend and site revenue per day, brand and channel. A full outer join keeps unmatched spend and sessions."""
    ads_df = paid_media.select(*CHANNEL_TYPE_DAY_GRAIN, "brand_tier", "spend", "clicks")
    site_df = _aggregate_site_conversions(
        _filter_paid_visits(sessions), CHANNEL_TYPE_DAY_GRAIN
    )
    return ads_df.join(site_df, CHANNEL_TYPE_DAY_GRAIN, "full").select(
        *CHANNEL_TYPE_DAY_GRAIN,
        *year_month_columns("date_nk"),
        null_to_empty("brand_tier").alias("brand_tier"),
        or_zero("spend").alias("spend"),
        or_zero("clicks").alias("ad_clicks"),
        or_zero("sessions").alias("sessions"),
        or_zero("revenue").alias("revenue_attributed"),
        or_zero("orders").alias("orders"),
        or_zero("converting_sessions").alias("converting_sessions"),
        ratio(or_zero("revenue"), "spend").alias("roas"),
        ratio("spend", "orders").alias("cost_per_acquisition"),
        ratio("spend", "clicks").alias("cost_per_click"),
        ratio("revenue", "orders").alias("avg_order_value"),
        percentage("converting_sessions", "sessions").alias("session_conversion_rate"),
    )


@mart(paid_media_daily, site_traffic_daily)
def mart_funnel_metrics(paid_media: DataFrame, traffic: DataFrame) -> DataFrame:
    """Eight-stage paid traffic funnel from impression to purchase, with conversion rates between stages."""
    ads_df = paid_media.withColumnsRenamed(
        {"impressions": "f1_impressions", "clicks": "f2_ad_clicks"}
    )
    site_stages = {
        "f3_sessions": F.sum("sessions"),
        "f4_engaged_sessions": F.sum("engaged_sessions"),
        "f5_add_to_carts": F.sum("add_to_carts"),
        "f6_checkouts": F.sum("checkouts"),
        "f7_purchases": F.sum("transactions"),
        "f8_revenue": F.sum("revenue").cast(MONEY_TOTAL_TYPE),
    }
    grouped_traffic = _filter_paid_visits(traffic).groupBy(*CHANNEL_TYPE_DAY_GRAIN)
    site_df = grouped_traffic.agg(
        *[agg_expr.alias(stage) for stage, agg_expr in site_stages.items()]
    )
    funnel_df = ads_df.join(site_df, CHANNEL_TYPE_DAY_GRAIN, "full").select(
        *CHANNEL_TYPE_DAY_GRAIN,
        *year_month_columns("date_nk"),
        *[
            or_zero(name).alias(name)
            for name in ("f1_impressions", "f2_ad_clicks", *site_stages, "spend")
        ],
    )
    return funnel_df.withColumns(
        {
            "click_through_rate": percentage("f2_ad_clicks", "f1_impressions"),
            "click_to_session_rate": percentage("f3_sessions", "f2_ad_clicks"),
            "session_to_cart_rate": percentage("f5_add_to_carts", "f3_sessions"),
            "cart_to_checkout_rate": percentage("f6_checkouts", "f5_add_to_carts"),
            "checkout_to_purchase_rate": percentage("f7_purchases", "f6_checkouts"),
            "overall_conversion_rate": percentage("f7_purchases", "f1_impressions", 4),
        }
    )


# Maps each column prefix in the monthly summary to its channel.
_SUMMARY_CHANNELS = {
    "meta": META,
    "google": GOOGLE,
    "tiktok": TIKTOK,
    "email": EMAIL,
    "influencer": INFLUENCER,
}


def _aggregate_monthly_totals(
    spend_days: DataFrame, sessions: DataFrame, mailings: DataFrame
) -> DataFrame:
    spend_days, sessions, mailings = [
        df.withColumn("month_start", trunc("date_nk", "month"))
        for df in (spend_days, sessions, mailings)
    ]
    spend_df = spend_days.groupBy(*BRAND_MONTH_GRAIN, "brand_tier").agg(
        F.sum("spend").cast(MONEY_TOTAL_TYPE).alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        *[
            F.sum(when(col("channel") == channel, col("spend")))
            .cast(MONEY_TOTAL_TYPE)
            .alias(f"{prefix}_spend")
            for prefix, channel in _SUMMARY_CHANNELS.items()
        ],
    )
    site_df = _aggregate_site_conversions(
        sessions, BRAND_MONTH_GRAIN, unique_visitors="user_pseudo_id"
    ).withColumnsRenamed(
        {
            "revenue": "total_revenue",
            "orders": "total_orders",
            "sessions": "total_sessions",
        }
    )
    email_df = mailings.groupBy(*BRAND_MONTH_GRAIN).agg(
        F.sum("revenue").alias("email_revenue"),
        F.sum("delivered").alias("emails_delivered"),
    )

    monthly_df = spend_df.join(site_df, BRAND_MONTH_GRAIN, "left").join(
        email_df, BRAND_MONTH_GRAIN, "left"
    )
    zero_fill_cols = [
        name
        for df in (site_df, email_df)
        for name in df.columns
        if name not in BRAND_MONTH_GRAIN
    ]
    zero_fill_cols += [f"{prefix}_spend" for prefix in _SUMMARY_CHANNELS]
    return monthly_df.select(
        *BRAND_MONTH_GRAIN,
        "brand_tier",
        "total_spend",
        "total_impressions",
        "total_clicks",
        *[or_zero(name).alias(name) for name in zero_fill_cols],
    )


@mart(mart_marketing_spend_daily, facts.fact_web_sessions, facts.fact_email_engagement)
def mart_marketing_summary(
    spend_days: DataFrame, sessions: DataFrame, mailings: DataFrame
) -> DataFrame:
    """Channel mix, blended efficiency and growth over the previous active month, per month and brand."""
    mix_metrics = {
        f"{prefix}_mix_pct": percentage(f"{prefix}_spend", "total_spend", 1)
        for prefix, channel in _SUMMARY_CHANNELS.items()
        if channel != EMAIL
    }
    efficiency_metrics = {
        "blended_roas": ratio("total_revenue", "total_spend"),
        "customer_acquisition_cost": ratio("total_spend", "total_orders"),
        "avg_order_value": ratio("total_revenue", "total_orders"),
        "blended_ctr": percentage("total_clicks", "total_impressions"),
        "blended_cpc": ratio("total_spend", "total_clicks"),
        "site_conversion_rate": percentage("converting_sessions", "total_sessions"),
    }
    window = Window.partitionBy("brand").orderBy("month_start")
    growth_metrics = {
        "spend_mom_growth_pct": growth_percentage("total_spend", window),
        "revenue_mom_growth_pct": growth_percentage("total_revenue", window),
        "roas_mom_growth_pct": growth_percentage("blended_roas", window),
    }
    monthly_df = _aggregate_monthly_totals(spend_days, sessions, mailings)
    return (
        monthly_df.withColumns(mix_metrics | efficiency_metrics)
        .withColumns(growth_metrics)
        .drop("converting_sessions")
    )


@mart(facts.fact_email_engagement)
def mart_email_performance(mailings: DataFrame) -> DataFrame:
    """List health and revenue efficiency metrics per email send."""
    return mailings.select(
        *facts.report_date_columns(),
        "brand",
        "brand_tier",
        "campaign_type",
        "campaign_name",
        "subject_line",
        *facts.EMAIL_COUNTS,
        "revenue",
        "delivery_rate",
        percentage("unsubscribed", "delivered", 4).alias("unsubscribe_rate"),
        percentage("bounced", "list_size", 4).alias("bounce_rate"),
        percentage("spam_complaints", "delivered", 4).alias("spam_rate"),
        ratio("revenue", "converted").alias("avg_order_value"),
        ratio("revenue", "clicked").alias("revenue_per_click"),
    )


@mart(facts.fact_influencer_performance)
def mart_influencer_roi(posts: DataFrame) -> DataFrame:
    """Engagement, click and revenue metrics per influencer post, normalized by audience size."""
    return posts.select(
        *facts.report_date_columns(),
        "brand",
        "brand_tier",
        *facts.CREATOR_COLUMNS,
        "category_promoted",
        "promo_code",
        *facts.POST_MEASURES,
        "cost_per_engagement",
        "cost_per_click",
        "cost_per_conversion",
        "roi",
        "emv_ratio",
        percentage("total_engagement", "creator_followers").alias(
            "follower_engagement_rate"
        ),
        ratio("revenue_attributed", "reach", per=1000).alias("revenue_per_1k_reach"),
        percentage("link_clicks", "impressions").alias("link_click_rate"),
    )
