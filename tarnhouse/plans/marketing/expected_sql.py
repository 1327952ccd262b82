"""DuckDB reference queries over the raw tables, used by the tests as the expected output of the marketing jobs."""

from tarnhouse.functions.expected_sql import mean, ratio_sql
from tarnhouse.plans.marketing.lookups import TRAFFIC_SOURCES

_YEAR_MONTH = "year(date_nk) AS year, month(date_nk) AS month"
_ADS = "ad_reports WHERE platform IN ('Meta Ads', 'Google Ads', 'TikTok Ads')"
_PAID_TYPE = "IF(platform = 'Google Ads', 'Paid Search', 'Paid Social')"

DIM_CAMPAIGNS = f"""
WITH lines AS (
    SELECT IF(platform = 'TikTok Ads',
            split_part(ad_id, '-', 1) || '-' || split_part(ad_id, '-', 2) || '-' || split_part(ad_id, '-', 3),
            campaign_id) AS campaign_nk,
        platform, brand, campaign_name AS title, IF(platform = 'Google Ads', channel_type, objective) AS objective
    FROM {_ADS})
SELECT campaign_nk, platform, brand, md5(campaign_nk || '|' || platform || '|' || brand) AS campaign_sk,
    title AS campaign_name, objective,
    CASE WHEN title LIKE '%Branded%' THEN 'Brand' WHEN title LIKE '%Generic%' THEN 'Generic'
        WHEN title LIKE '%Shopping%' THEN 'Shopping' WHEN title LIKE '%PMax%' THEN 'Performance Max'
        WHEN title LIKE '%DPA%' THEN 'Dynamic Product Ads' WHEN title LIKE '%Retargeting%' THEN 'Retargeting'
        WHEN regexp_matches(title, 'Lookalike|Prospecting') THEN 'Prospecting'
        WHEN title LIKE '%Awareness%' THEN 'Awareness' WHEN title LIKE '%Video%' THEN 'Video'
        WHEN title LIKE '%DemandGen%' THEN 'Demand Gen' WHEN title LIKE '%Engagement%' THEN 'Engagement'
        WHEN title LIKE '%SparkAds%' THEN 'Spark Ads'
        WHEN regexp_matches(title, 'BlackFriday|Sale|Payday') THEN 'Promotional' ELSE 'Other' END AS campaign_type
FROM lines QUALIFY row_number() OVER (PARTITION BY campaign_nk, platform, brand ORDER BY title, objective) = 1"""

FACT_META_INSIGHTS = f"""
SELECT md5(campaign_id || '|' || date_nk || '|' || publisher_platform || '|' || brand) AS meta_insight_sk,
    campaign_id AS campaign_nk, campaign_name, campaign_sk, campaign_type, objective, publisher_platform, date_nk,
    {_YEAR_MONTH}, spend, impressions, ad_clicks, reach, video_p25, video_p100, brand, brand_tier, ingest_date
FROM ad_reports LEFT JOIN brands USING (brand)
LEFT JOIN (SELECT campaign_nk AS campaign_id, platform, brand, campaign_sk, campaign_type FROM ({DIM_CAMPAIGNS}))
    USING (campaign_id, platform, brand)
WHERE platform = 'Meta Ads'"""

FACT_GOOGLE_ADS = f"""
SELECT md5(ad_id || '|' || date_nk || '|' || device || '|' || brand) AS google_ads_sk, account_id,
    campaign_id AS campaign_nk, campaign_name, ad_id AS ad_nk,
    md5(campaign_id || '|Google Ads|' || brand) AS campaign_sk, channel_type,
    CASE WHEN channel_type = 'PERFORMANCE_MAX' THEN 'Performance Max' WHEN channel_type = 'DEMAND_GEN' THEN 'Demand Gen'
        WHEN channel_type = 'VIDEO' THEN 'Video / YouTube'
        WHEN channel_type = 'SHOPPING' THEN IF(campaign_name LIKE '%Smart%', 'Smart Shopping', 'Shopping')
        WHEN campaign_name LIKE '%Branded%' THEN 'Branded Search'
        WHEN campaign_name LIKE '%Generic%' THEN 'Generic Search'
        WHEN campaign_name LIKE '%Competitor%' THEN 'Competitor Search' ELSE 'Other Search' END AS channel_group,
    date_nk, {_YEAR_MONTH}, device, spend, impressions, ad_clicks, conversions, conversions_value, brand, brand_tier,
    ingest_date
FROM ad_reports LEFT JOIN brands USING (brand) WHERE platform = 'Google Ads'"""

FACT_TIKTOK_ADS = f"""
SELECT md5(ad_id || '|' || date_nk || '|' || brand) AS tiktok_ad_sk, ad_id AS ad_nk, account_id, campaign_name,
    objective, date_nk, {_YEAR_MONTH}, spend, impressions, ad_clicks, reach, round(conversions)::BIGINT AS conversions,
    video_p25, video_p100, brand, brand_tier, ingest_date
FROM ad_reports LEFT JOIN brands USING (brand) WHERE platform = 'TikTok Ads'"""

FACT_WEB_SESSIONS = f"""
SELECT md5(session_id || '|' || brand) AS session_sk, session_id AS session_nk, user_pseudo_id, date_nk, {_YEAR_MONTH},
    dayofweek(date_nk) AS day_of_week, session_timestamp, utm_source, utm_medium, channel_group, utm_campaign,
    coalesce(level_1, channel_group) AS traffic_source_l1, coalesce(level_2, utm_source) AS traffic_source_l2,
    device_category, country, landing_page, page_views, session_duration_seconds, is_bounced, is_engaged_session,
    is_new_user, transactions, revenue, add_to_carts, checkouts, brand, brand_tier, ingest_date
FROM web_sessions LEFT JOIN brands USING (brand)
LEFT JOIN (VALUES {", ".join(map(str, TRAFFIC_SOURCES))}) AS known(utm_source, utm_medium, level_1, level_2)
    USING (utm_source, utm_medium)"""

_EMAIL_MEASURES = """list_size, delivered, opened, unique_opens, clicked, unique_clicks, unsubscribed, bounced,
    spam_complaints, converted, revenue"""

FACT_EMAIL_ENGAGEMENT = f"""
SELECT md5(campaign_id || '|' || date_nk || '|' || brand) AS email_engagement_sk, campaign_id AS campaign_nk,
    campaign_name, campaign_type, subject_line, date_nk, {_YEAR_MONTH}, send_timestamp, {_EMAIL_MEASURES},
    {ratio_sql("delivered", "list_size", 2, 100)} AS delivery_rate, brand, brand_tier, ingest_date
FROM email_sends LEFT JOIN brands USING (brand)"""

MART_EMAIL_PERFORMANCE = f"""
SELECT date_nk, year, month, brand, brand_tier, campaign_type, campaign_name, subject_line, {_EMAIL_MEASURES},
    delivery_rate, {ratio_sql("unsubscribed", "delivered", 4, 100)} AS unsubscribe_rate,
    {ratio_sql("bounced", "list_size", 4, 100)} AS bounce_rate,
    {ratio_sql("spam_complaints", "delivered", 4, 100)} AS spam_rate,
    {ratio_sql("revenue", "converted")} AS avg_order_value, {ratio_sql("revenue", "clicked")} AS revenue_per_click
FROM ({FACT_EMAIL_ENGAGEMENT})"""

_CREATOR = "creator_handle, creator_name, creator_tier, creator_followers, platform, content_type"
_POST_MEASURES = f"""cost, reach, impressions, likes, comments, shares, saves, total_engagement, link_clicks,
    conversions, revenue_attributed, emv, {ratio_sql("cost", "total_engagement", 4)} AS cost_per_engagement,
    {ratio_sql("cost", "link_clicks")} AS cost_per_click, {ratio_sql("cost", "conversions")} AS cost_per_conversion,
    {ratio_sql("revenue_attributed", "cost")} AS roi, {ratio_sql("emv", "cost")} AS emv_ratio"""

FACT_INFLUENCER_PERFORMANCE = f"""
SELECT md5(post_id || '|' || brand) AS influencer_sk, post_id AS post_nk, {_CREATOR}, date_nk, {_YEAR_MONTH}, post_url,
    category_promoted, promo_code, {_POST_MEASURES}, brand, brand_tier, ingest_date
FROM creator_posts LEFT JOIN brands USING (brand)"""

MART_INFLUENCER_ROI = f"""
SELECT date_nk, {_YEAR_MONTH}, brand, brand_tier, {_CREATOR}, category_promoted, promo_code, {_POST_MEASURES},
    {ratio_sql("total_engagement", "creator_followers", 2, 100)} AS follower_engagement_rate,
    {ratio_sql("revenue_attributed", "reach", 2, 1000)} AS revenue_per_1k_reach,
    {ratio_sql("link_clicks", "impressions", 2, 100)} AS link_click_rate
FROM creator_posts LEFT JOIN brands USING (brand)"""

_DELIVERY = """sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(reach)::BIGINT AS reach"""
_UNIT_COSTS = f"""{ratio_sql("spend", "impressions", 2, 1000)} AS cpm, {ratio_sql("spend", "clicks")} AS cpc,
    {ratio_sql("clicks", "impressions", 4, 100)} AS ctr"""
_CONVERSION_COSTS = f"""{ratio_sql("conversions", "clicks", 2, 100)} AS conversion_rate,
    {ratio_sql("spend", "conversions")} AS cost_per_conversion"""

MART_MARKETING_SPEND_DAILY = f"""
WITH lines(date_nk, brand, channel, channel_type, spend, impressions, clicks, reach) AS (
    SELECT date_nk, brand, platform, {_PAID_TYPE}, spend, impressions, ad_clicks, IF(platform = 'Google Ads', 0, reach)
    FROM {_ADS}
    UNION ALL SELECT date_nk, brand, 'Email', 'Email', 0, 0, clicked, delivered FROM email_sends
    UNION ALL SELECT date_nk, brand, 'Influencer', 'Influencer', cost, impressions, link_clicks, reach
    FROM creator_posts),
totals AS (
    SELECT date_nk, brand, channel, {_YEAR_MONTH}, dayofweek(date_nk) AS day_of_week, brand_tier, channel_type,
        {_DELIVERY}
    FROM lines LEFT JOIN brands USING (brand) GROUP BY ALL)
SELECT *, {_UNIT_COSTS}, {mean("spend", over="OVER seven")} AS spend_7d_avg,
    {mean("spend", over="OVER four_weeks")} AS spend_28d_avg
FROM totals
WINDOW seven AS (PARTITION BY brand, channel ORDER BY date_nk ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY brand, channel ORDER BY date_nk ROWS 27 PRECEDING)"""

MART_CHANNEL_PERFORMANCE = f"""
WITH lines(date_nk, brand, channel, channel_type, spend, impressions, clicks, reach, conversions, revenue, visits) AS (
    SELECT date_nk, brand, platform, 'Paid Social', spend, impressions, ad_clicks, reach, 0, 0, 0
    FROM ad_reports WHERE platform = 'Meta Ads'
    UNION ALL SELECT date_nk, brand, platform, 'Paid Search', spend, impressions, ad_clicks, 0, conversions,
        conversions_value, 0
    FROM ad_reports WHERE platform = 'Google Ads'
    UNION ALL SELECT date_nk, brand, platform, 'Paid Social', spend, impressions, ad_clicks, reach, round(conversions),
        0, 0
    FROM ad_reports WHERE platform = 'TikTok Ads'
    UNION ALL SELECT date_nk, brand, 'Email', 'Owned', 0, delivered, clicked, delivered, converted, revenue, 0
    FROM email_sends
    UNION ALL SELECT date_nk, brand, 'Influencer', 'Earned', cost, impressions, link_clicks, reach, conversions,
        revenue_attributed, 0
    FROM creator_posts
    UNION ALL SELECT date_nk, brand, 'Website (GA4)', 'All Traffic', 0, 0, 0, 0, transactions, revenue, 1
    FROM web_sessions),
totals AS (
    SELECT date_nk, brand, channel, {_YEAR_MONTH}, brand_tier, channel_type, {_DELIVERY},
        round(sum(conversions))::BIGINT AS conversions, sum(revenue) AS revenue, sum(visits)::BIGINT AS sessions
    FROM lines LEFT JOIN brands USING (brand) GROUP BY ALL)
SELECT *, {_UNIT_COSTS}, {_CONVERSION_COSTS}, {ratio_sql("revenue", "spend")} AS roas FROM totals"""

MART_CAMPAIGN_PERFORMANCE = f"""
WITH lines AS (
    SELECT date_nk, brand, 'Meta Ads' AS channel, campaign_name, campaign_type, objective, brand_tier, spend,
        impressions, ad_clicks AS clicks, reach, 0 AS conversions, 0 AS conversions_value
    FROM ({FACT_META_INSIGHTS})
    UNION ALL SELECT date_nk, brand, 'Google Ads', campaign_name, channel_group, channel_type, brand_tier, spend,
        impressions, ad_clicks, 0, conversions, conversions_value
    FROM ({FACT_GOOGLE_ADS})
    UNION ALL SELECT date_nk, brand, 'TikTok Ads', campaign_name, 'TikTok', objective, brand_tier, spend, impressions,
        ad_clicks, reach, conversions, 0
    FROM ({FACT_TIKTOK_ADS})),
totals AS (
    SELECT date_nk, brand, channel, campaign_name, campaign_type, objective, {_YEAR_MONTH}, brand_tier, {_DELIVERY},
        round(sum(conversions))::BIGINT AS conversions, sum(conversions_value) AS conversions_value
    FROM lines GROUP BY ALL)
SELECT *, {_UNIT_COSTS}, {_CONVERSION_COSTS}, {ratio_sql("conversions_value", "spend")} AS roas FROM totals"""

_PAID_SIDES = f"""
WITH bought AS (
    SELECT date_nk, brand, platform AS channel, {_PAID_TYPE} AS kind, true AS has_ads, sum(spend) AS cost,
        sum(ad_clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS shown
    FROM {_ADS} GROUP BY ALL),
site AS (
    SELECT date_nk, brand, traffic_source_l2 AS channel, traffic_source_l1 AS kind, count(*) AS visits,
        count(*) FILTER (is_engaged_session) AS engaged, count(DISTINCT session_nk) AS ids,
        count(DISTINCT session_nk) FILTER (transactions > 0) AS buying_ids, sum(add_to_carts)::BIGINT AS carts,
        sum(checkouts)::BIGINT AS checkouts, sum(transactions)::BIGINT AS purchases, sum(revenue) AS revenue
    FROM ({FACT_WEB_SESSIONS}) WHERE kind IN ('Paid Search', 'Paid Social', 'Paid Shopping') GROUP BY ALL)
SELECT * FROM bought FULL JOIN site USING (date_nk, brand, channel, kind)"""

MART_MARKETING_ROAS = f"""
SELECT date_nk, brand, channel, kind AS channel_type, {_YEAR_MONTH},
    coalesce(IF(has_ads, brand_tier, NULL), '') AS brand_tier, coalesce(cost, 0) AS spend,
    coalesce(clicks, 0) AS ad_clicks, coalesce(ids, 0) AS sessions, coalesce(revenue, 0) AS revenue_attributed,
    coalesce(purchases, 0) AS orders, coalesce(buying_ids, 0) AS converting_sessions,
    {ratio_sql("revenue_attributed", "cost")} AS roas, {ratio_sql("cost", "purchases")} AS cost_per_acquisition,
    {ratio_sql("cost", "clicks")} AS cost_per_click, {ratio_sql("revenue", "purchases")} AS avg_order_value,
    {ratio_sql("buying_ids", "ids", 2, 100)} AS session_conversion_rate
FROM ({_PAID_SIDES}) LEFT JOIN brands USING (brand)"""

MART_FUNNEL_METRICS = f"""
SELECT date_nk, brand, channel, kind AS channel_type, {_YEAR_MONTH}, coalesce(shown, 0) AS f1_impressions,
    coalesce(clicks, 0) AS f2_ad_clicks, coalesce(visits, 0) AS f3_sessions,
    coalesce(engaged, 0) AS f4_engaged_sessions,
    coalesce(carts, 0) AS f5_add_to_carts, coalesce(checkouts, 0) AS f6_checkouts,
    coalesce(purchases, 0) AS f7_purchases, coalesce(revenue, 0) AS f8_revenue, coalesce(cost, 0) AS spend,
    {ratio_sql("f2_ad_clicks", "f1_impressions", 2, 100)} AS click_through_rate,
    {ratio_sql("f3_sessions", "f2_ad_clicks", 2, 100)} AS click_to_session_rate,
    {ratio_sql("f5_add_to_carts", "f3_sessions", 2, 100)} AS session_to_cart_rate,
    {ratio_sql("f6_checkouts", "f5_add_to_carts", 2, 100)} AS cart_to_checkout_rate,
    {ratio_sql("f7_purchases", "f6_checkouts", 2, 100)} AS checkout_to_purchase_rate,
    {ratio_sql("f7_purchases", "f1_impressions", 4, 100)} AS overall_conversion_rate
FROM ({_PAID_SIDES})"""


def _growth_rate_sql(value: str) -> str:
    return ratio_sql(
        f"{value} - lag({value}) OVER months", f"lag({value}) OVER months", 1, 100
    )


MART_MARKETING_SUMMARY = f"""
WITH spent AS (
    SELECT date_trunc('month', date_nk)::DATE AS month_start, brand, brand_tier, sum(spend) AS total_spend,
        sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
        coalesce(sum(spend) FILTER (channel = 'Meta Ads'), 0) AS meta_spend,
        coalesce(sum(spend) FILTER (channel = 'Google Ads'), 0) AS google_spend,
        coalesce(sum(spend) FILTER (channel = 'TikTok Ads'), 0) AS tiktok_spend,
        coalesce(sum(spend) FILTER (channel = 'Email'), 0) AS email_spend,
        coalesce(sum(spend) FILTER (channel = 'Influencer'), 0) AS influencer_spend
    FROM ({MART_MARKETING_SPEND_DAILY}) GROUP BY ALL),
site AS (
    SELECT date_trunc('month', date_nk)::DATE AS month_start, brand, sum(revenue) AS revenue,
        sum(transactions)::BIGINT AS purchases, count(DISTINCT session_id) AS ids,
        count(DISTINCT user_pseudo_id) AS visitors, count(DISTINCT session_id) FILTER (transactions > 0) AS buying_ids
    FROM web_sessions GROUP BY ALL),
mailed AS (
    SELECT date_trunc('month', date_nk)::DATE AS month_start, brand, sum(revenue) AS mail_revenue,
        sum(delivered)::BIGINT AS mails
    FROM email_sends GROUP BY ALL),
blended AS (
    SELECT month_start, brand, brand_tier, total_spend, total_impressions, total_clicks,
        coalesce(revenue, 0) AS total_revenue, coalesce(purchases, 0) AS total_orders,
        coalesce(ids, 0) AS total_sessions, coalesce(visitors, 0) AS unique_visitors,
        coalesce(mail_revenue, 0) AS email_revenue, coalesce(mails, 0) AS emails_delivered,
        meta_spend, google_spend, tiktok_spend, email_spend, influencer_spend,
        {ratio_sql("meta_spend", "total_spend", 1, 100)} AS meta_mix_pct,
        {ratio_sql("google_spend", "total_spend", 1, 100)} AS google_mix_pct,
        {ratio_sql("tiktok_spend", "total_spend", 1, 100)} AS tiktok_mix_pct,
        {ratio_sql("influencer_spend", "total_spend", 1, 100)} AS influencer_mix_pct,
        {ratio_sql("total_revenue", "total_spend")} AS blended_roas,
        {ratio_sql("total_spend", "total_orders")} AS customer_acquisition_cost,
        {ratio_sql("total_revenue", "total_orders")} AS avg_order_value,
        {ratio_sql("total_clicks", "total_impressions", 2, 100)} AS blended_ctr,
        {ratio_sql("total_spend", "total_clicks")} AS blended_cpc,
        {ratio_sql("buying_ids", "ids", 2, 100)} AS site_conversion_rate
    FROM spent LEFT JOIN site USING (month_start, brand) LEFT JOIN mailed USING (month_start, brand))
SELECT *, {_growth_rate_sql("total_spend")} AS spend_mom_growth_pct, {_growth_rate_sql("total_revenue")} AS revenue_mom_growth_pct,
    {_growth_rate_sql("blended_roas::DECIMAL(18, 2)")} AS roas_mom_growth_pct
FROM blended WINDOW months AS (PARTITION BY brand ORDER BY month_start)"""
