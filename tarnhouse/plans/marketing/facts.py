"""The campaign dimension and one fact table per marketing source. Facts keep all rows, including restatements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, split_part, struct, when

from tarnhouse.functions.dates import day_of_week, year_month_columns
from tarnhouse.functions.keys import surrogate_key
from tarnhouse.functions.ratios import percentage, ratio
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.plans.marketing import lookups
from tarnhouse.plans.marketing.lookups import GOOGLE, META, TIKTOK
from tarnhouse.plans.warehouse.storage import conformed, add_brand_tier
from tarnhouse.sources.raw import (
    AD_REPORTS,
    BRANDS,
    CREATOR_POSTS,
    EMAIL_SENDS,
    WEB_SESSIONS,
)

CAMPAIGN_KEY = ["campaign_nk", "platform", "brand"]

EMAIL_COUNTS = [
    "list_size",
    "delivered",
    "opened",
    "unique_opens",
    "clicked",
    "unique_clicks",
    "unsubscribed",
    "bounced",
    "spam_complaints",
    "converted",
]
CREATOR_COLUMNS = [
    "creator_handle",
    "creator_name",
    "creator_tier",
    "creator_followers",
    "platform",
    "content_type",
]
POST_MEASURES = [
    "cost",
    "reach",
    "impressions",
    "likes",
    "comments",
    "shares",
    "saves",
    "total_engagement",
    "link_clicks",
    "conversions",
    "revenue_attributed",
    "emv",
]


def report_date_columns() -> list[Column]:
    """Return the `date_nk`, `year` and `month` columns."""
    return [col("date_nk"), *year_month_columns("date_nk")]


def round_to_integer(column: Column | str) -> Column:
    """Round a decimal count to a bigint, half away from zero. A plain cast would truncate it."""
    return F.round(column).cast("bigint")


def _build_fact(df: DataFrame, brands: DataFrame, *columns: Column | str) -> DataFrame:
    return add_brand_tier(df, brands).select(
        *columns, "brand", "brand_tier", "ingest_date"
    )


def _get_platform_rows(ad_reports: DataFrame, platform: str) -> DataFrame:
    platform_df = ad_reports.filter(col("platform") == platform)
    return platform_df.withColumnsRenamed(
        {"campaign_id": "campaign_nk", "ad_id": "ad_nk"}
    )


@conformed(AD_REPORTS)
def dim_campaigns(ad_reports: DataFrame) -> DataFrame:
    """Build one row per campaign, platform and brand. A renamed campaign keeps the name that sorts first."""
    platform = col("platform")
    name = col("campaign_name")
    sep = lit("-")
    # TikTok reports no campaign ID, so derive it from the first three segments of the ad ID.
    first, second, third = [
        split_part("ad_id", sep, lit(part_num)) for part_num in (1, 2, 3)
    ]
    campaign_nk = when(
        platform == TIKTOK, concat(first, sep, second, sep, third)
    ).otherwise(col("campaign_id"))
    objective = when(platform == GOOGLE, col("channel_type")).otherwise(
        col("objective")
    )
    sort_key = struct(
        name.isNull(), name, objective.isNull(), objective.alias("objective")
    )

    ads = ad_reports.filter(platform.isin(META, GOOGLE, TIKTOK)).withColumn(
        "campaign_nk", campaign_nk
    )
    campaigns = ads.groupBy(*CAMPAIGN_KEY).agg(F.min(sort_key).alias("label"))
    return campaigns.select(
        *CAMPAIGN_KEY,
        surrogate_key(*CAMPAIGN_KEY).alias("campaign_sk"),
        "label.campaign_name",
        "label.objective",
        lookups.campaign_type(col("label.campaign_name")).alias("campaign_type"),
    )


@conformed(AD_REPORTS, dim_campaigns, BRANDS)
def fact_meta_insights(
    ad_reports: DataFrame, campaigns: DataFrame, brands: DataFrame
) -> DataFrame:
    """Build daily Meta Ads facts per campaign and placement.

    `campaign_type` comes from the dimension, so a renamed campaign is not split across types.
    """
    campaign_types = campaigns.select(*CAMPAIGN_KEY, "campaign_sk", "campaign_type")
    return _build_fact(
        skew_aware_join(
            _get_platform_rows(ad_reports, META), campaign_types, CAMPAIGN_KEY
        ),
        brands,
        surrogate_key("campaign_nk", "date_nk", "publisher_platform", "brand").alias(
            "meta_insight_sk"
        ),
        "campaign_nk",
        "campaign_name",
        "campaign_sk",
        "campaign_type",
        "objective",
        "publisher_platform",
        *report_date_columns(),
        "spend",
        "impressions",
        "ad_clicks",
        "reach",
        "video_p25",
        "video_p100",
    )


@conformed(AD_REPORTS, BRANDS)
def fact_google_ads(ad_reports: DataFrame, brands: DataFrame) -> DataFrame:
    """Build daily Google Ads facts per ad and device, classified by channel group."""
    return _build_fact(
        _get_platform_rows(ad_reports, GOOGLE),
        brands,
        surrogate_key("ad_nk", "date_nk", "device", "brand").alias("google_ads_sk"),
        "account_id",
        "campaign_nk",
        "campaign_name",
        "ad_nk",
        surrogate_key(*CAMPAIGN_KEY).alias("campaign_sk"),
        "channel_type",
        lookups.channel_group(col("channel_type"), col("campaign_name")).alias(
            "channel_group"
        ),
        *report_date_columns(),
        "device",
        "spend",
        "impressions",
        "ad_clicks",
        "conversions",
        "conversions_value",
    )


@conformed(AD_REPORTS, BRANDS)
def fact_tiktok_ads(ad_reports: DataFrame, brands: DataFrame) -> DataFrame:
    """Build daily TikTok Ads facts per ad."""
    return _build_fact(
        _get_platform_rows(ad_reports, TIKTOK),
        brands,
        surrogate_key("ad_nk", "date_nk", "brand").alias("tiktok_ad_sk"),
        "ad_nk",
        "account_id",
        "campaign_name",
        "objective",
        *report_date_columns(),
        "spend",
        "impressions",
        "ad_clicks",
        "reach",
        round_to_integer("conversions").alias("conversions"),
        "video_p25",
        "video_p100",
    )


@conformed(WEB_SESSIONS, lookups.map_utm_sources, BRANDS)
def fact_web_sessions(
    web_sessions: DataFrame, traffic_sources: DataFrame, brands: DataFrame
) -> DataFrame:
    """Build web session facts with traffic sources. Unmapped UTM pairs default to `channel_group` and `utm_source`."""
    return _build_fact(
        web_sessions.join(traffic_sources, ["utm_source", "utm_medium"], "left"),
        brands,
        surrogate_key("session_id", "brand").alias("session_sk"),
        col("session_id").alias("session_nk"),
        "user_pseudo_id",
        *report_date_columns(),
        day_of_week("date_nk").alias("day_of_week"),
        "session_timestamp",
        "utm_source",
        "utm_medium",
        "channel_group",
        "utm_campaign",
        coalesce("traffic_source_l1", "channel_group").alias("traffic_source_l1"),
        coalesce("traffic_source_l2", "utm_source").alias("traffic_source_l2"),
        "device_category",
        "country",
        "landing_page",
        "page_views",
        "session_duration_seconds",
        "is_bounced",
        "is_engaged_session",
        "is_new_user",
        "transactions",
        "revenue",
        "add_to_carts",
        "checkouts",
    )


@conformed(EMAIL_SENDS, BRANDS)
def fact_email_engagement(email_sends: DataFrame, brands: DataFrame) -> DataFrame:
    """Build email send facts with engagement metrics and delivery rate."""
    return _build_fact(
        email_sends,
        brands,
        surrogate_key("campaign_id", "date_nk", "brand").alias("email_engagement_sk"),
        col("campaign_id").alias("campaign_nk"),
        "campaign_name",
        "campaign_type",
        "subject_line",
        *report_date_columns(),
        "send_timestamp",
        *EMAIL_COUNTS,
        "revenue",
        percentage("delivered", "list_size").alias("delivery_rate"),
    )


@conformed(CREATOR_POSTS, BRANDS)
def fact_influencer_performance(
    creator_posts: DataFrame, brands: DataFrame
) -> DataFrame:
    """Build influencer post facts with unit costs and ROI."""
    return _build_fact(
        creator_posts,
        brands,
        surrogate_key("post_id", "brand").alias("influencer_sk"),
        col("post_id").alias("post_nk"),
        *CREATOR_COLUMNS,
        *report_date_columns(),
        "post_url",
        "category_promoted",
        "promo_code",
        *POST_MEASURES,
        ratio("cost", "total_engagement", 4).alias("cost_per_engagement"),
        ratio("cost", "link_clicks").alias("cost_per_click"),
        ratio("cost", "conversions").alias("cost_per_conversion"),
        ratio("revenue_attributed", "cost").alias("roi"),
        ratio("emv", "cost").alias("emv_ratio"),
    )
