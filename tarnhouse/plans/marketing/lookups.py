"""Marketing reference data: channels, traffic sources and campaign classification rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnhouse.functions.rules import first_match
from tarnhouse.plans.model import Setting
from tarnhouse.plans.warehouse.storage import conformed
from tarnhouse.sources.literals import create_literal_df

META = "Meta Ads"
GOOGLE = "Google Ads"
TIKTOK = "TikTok Ads"
EMAIL = "Email"
INFLUENCER = "Influencer"

# Level 1 traffic sources attributed to ad spend.
PAID_TRAFFIC = ("Paid Search", "Paid Social", "Paid Shopping")

# (campaign name keyword, campaign type). The first substring match wins, so 'NonBranded' matches 'Branded'.
CAMPAIGN_TYPES = (
    ("Branded", "Brand"),
    ("Generic", "Generic"),
    ("Shopping", "Shopping"),
    ("PMax", "Performance Max"),
    ("DPA", "Dynamic Product Ads"),
    ("Retargeting", "Retargeting"),
    ("Lookalike", "Prospecting"),
    ("Prospecting", "Prospecting"),
    ("Awareness", "Awareness"),
    ("Video", "Video"),
    ("DemandGen", "Demand Gen"),
    ("Engagement", "Engagement"),
    ("SparkAds", "Spark Ads"),
    ("BlackFriday", "Promotional"),
    ("Sale", "Promotional"),
    ("Payday", "Promotional"),
)

# (Google Ads channel type, campaign name keyword, channel group). The first match wins; None is a wildcard.
CHANNEL_GROUPS = (
    ("PERFORMANCE_MAX", None, "Performance Max"),
    ("DEMAND_GEN", None, "Demand Gen"),
    ("VIDEO", None, "Video / YouTube"),
    ("SHOPPING", "Smart", "Smart Shopping"),
    ("SHOPPING", None, "Shopping"),
    (None, "Branded", "Branded Search"),
    (None, "Generic", "Generic Search"),
    (None, "Competitor", "Competitor Search"),
    (None, None, "Other Search"),
)

# (utm_source, utm_medium, traffic source level 1, level 2).
TRAFFIC_SOURCES = (
    ("google", "cpc", "Paid Search", "Google Ads"),
    ("google", "organic", "Organic Search", "Google Organic"),
    ("google", "shopping", "Paid Shopping", "Google Shopping"),
    ("bing", "cpc", "Paid Search", "Microsoft Ads"),
    ("facebook", "cpc", "Paid Social", "Meta Ads"),
    ("instagram", "cpc", "Paid Social", "Meta Ads"),
    ("tiktok", "cpc", "Paid Social", "TikTok Ads"),
    ("email", "email", "Email", "Email / CRM"),
    ("(direct)", "(none)", "Direct", "Direct"),
    ("affiliate", "referral", "Affiliates", "Affiliate Partners"),
    ("pinterest", "referral", "Organic Social", "Pinterest"),
    ("youtube", "video", "Video", "YouTube"),
    ("influencer", "referral", "Influencer", "Influencer"),
)

# (channel level 1, level 2, level 3, source system).
MARKETING_CHANNELS = (
    ("Paid Social", "Meta Ads", "Facebook", "meta_ads"),
    ("Paid Social", "Meta Ads", "Instagram", "meta_ads"),
    ("Paid Social", "Meta Ads", "Audience Network", "meta_ads"),
    ("Paid Social", "TikTok Ads", "TikTok", "tiktok_ads"),
    ("Paid Search", "Google Ads", "Search", "google_ads"),
    ("Paid Search", "Google Ads", "Shopping", "google_ads"),
    ("Paid Search", "Google Ads", "Performance Max", "google_ads"),
    ("Paid Search", "Google Ads", "Demand Gen", "google_ads"),
    ("Paid Search", "Google Ads", "Video", "google_ads"),
    ("Paid Search", "Google Ads", "Display", "google_ads"),
    ("Email", "Email / CRM", "Promotional", "email"),
    ("Email", "Email / CRM", "Automated", "email"),
    ("Email", "Email / CRM", "Transactional", "email"),
    ("Influencer", "Influencer", "Instagram", "influencer"),
    ("Influencer", "Influencer", "TikTok", "influencer"),
    ("Influencer", "Influencer", "YouTube", "influencer"),
    ("Organic Search", "Google Organic", "SEO", "ga4"),
    ("Direct", "Direct", "Direct", "ga4"),
    ("Referral", "Affiliates", "Affiliate", "ga4"),
    ("Organic Social", "Social Organic", "Pinterest", "ga4"),
)


def campaign_type(campaign_name: Column) -> Column:
    """Derive the campaign type from keywords in the campaign name (case-sensitive)."""
    return first_match(
        [(campaign_name.contains(keyword), label) for keyword, label in CAMPAIGN_TYPES],
        "Other",
    )


def channel_group(channel_type: Column, campaign_name: Column) -> Column:
    """Derive the Google Ads channel group from the channel type and campaign name (case-sensitive)."""
    wildcard = lit(True)
    return first_match(
        (
            (channel_type == rule_type if rule_type else wildcard)
            & (campaign_name.contains(keyword) if keyword else wildcard),
            group,
        )
        for rule_type, keyword, group in CHANNEL_GROUPS
    )


@conformed(Setting.SESSION)
def map_channel_grouping(spark: SparkSession) -> DataFrame:
    """Lookup table of the `channel_group` rules, so analysts can trace how a row was classified."""
    rules = [(priority, *rule) for priority, rule in enumerate(CHANNEL_GROUPS, start=1)]
    return create_literal_df(
        spark,
        rules,
        "priority int, channel_type string, name_contains string, channel_group string",
    )


@conformed(Setting.SESSION)
def map_utm_sources(spark: SparkSession) -> DataFrame:
    """Lookup table mapping each known UTM source and medium to a two-level traffic source."""
    schema = "utm_source string, utm_medium string, traffic_source_l1 string, traffic_source_l2 string"
    return create_literal_df(spark, TRAFFIC_SOURCES, schema)


@conformed(Setting.SESSION)
def dim_marketing_channels(spark: SparkSession) -> DataFrame:
    """Marketing channel dimension with a three-level hierarchy."""
    schema = (
        "channel_l1 string, channel_l2 string, channel_l3 string, source_system string"
    )
    return create_literal_df(spark, MARKETING_CHANNELS, schema)
