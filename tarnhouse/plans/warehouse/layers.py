"""Registry of warehouse models."""

from tarnhouse.plans import calendars
from tarnhouse.plans.marketing import facts, lookups, marts
from tarnhouse.plans.model import Model
from tarnhouse.plans.retail import models as retail
from tarnhouse.specs import validate_choice

VIEWS = (retail.order_versions, retail.customer_versions, retail.product_versions)

# Published for analysts alongside the fact tables that use them, but not reported as standalone models.
LOOKUP_TABLES = (
    retail.map_brand,
    lookups.map_utm_sources,
    lookups.map_channel_grouping,
)

TABLES = (
    retail.dim_customers,
    retail.dim_products,
    facts.dim_campaigns,
    calendars.dim_time,
    lookups.dim_marketing_channels,
    retail.fact_orders,
    facts.fact_meta_insights,
    facts.fact_google_ads,
    facts.fact_tiktok_ads,
    facts.fact_web_sessions,
    facts.fact_email_engagement,
    facts.fact_influencer_performance,
    retail.mart_daily_sales,
    retail.mart_revenue_by_brand,
    retail.mart_customer_segments,
    retail.mart_product_performance,
    marts.mart_marketing_spend_daily,
    marts.mart_channel_performance,
    marts.mart_campaign_performance,
    marts.mart_marketing_roas,
    marts.mart_funnel_metrics,
    marts.mart_marketing_summary,
    marts.mart_email_performance,
    marts.mart_influencer_roi,
)

MODELS = {model.name: model for model in (*VIEWS, *LOOKUP_TABLES, *TABLES)}


def get_model(name: str) -> Model:
    """Look up a model by the name used in a spec or on the command line."""
    validate_choice("the model", name, MODELS)
    return MODELS[name]
