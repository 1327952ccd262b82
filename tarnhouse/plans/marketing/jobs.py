"""Marketing jobs. Each job reads raw tables from `source_dir` and writes to the lake at `lake_dir`."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnhouse.functions.dates import date_literal
from tarnhouse.plans.marketing import audience, conversion, facts, lookups, marts
from tarnhouse.plans.run import Run
from tarnhouse.plans.warehouse.refresh import refresh_model
from tarnhouse.sources.raw import WEB_SESSIONS


def dim_campaigns(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite and validate `odl.dim_campaigns`: campaigns from the three ad platforms, classified by name."""
    return refresh_model(Run(spark, source_dir, lake_dir), facts.dim_campaigns)


def fact_meta_insights(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite and validate `odl.fact_meta_insights`: daily Meta ad metrics with campaign key and type."""
    return refresh_model(Run(spark, source_dir, lake_dir), facts.fact_meta_insights)


def fact_google_ads(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the channel grouping rules table, then overwrite and validate `odl.fact_google_ads`."""
    run = Run(spark, source_dir, lake_dir)
    run.store(lookups.map_channel_grouping)
    return refresh_model(run, facts.fact_google_ads)


def fact_tiktok_ads(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite and validate `odl.fact_tiktok_ads`: daily TikTok ad metrics with conversions and video plays."""
    return refresh_model(Run(spark, source_dir, lake_dir), facts.fact_tiktok_ads)


def fact_web_sessions(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the traffic source mapping, then overwrite and validate `odl.fact_web_sessions`, which uses it."""
    run = Run(spark, source_dir, lake_dir)
    run.store(lookups.map_utm_sources)
    return refresh_model(run, facts.fact_web_sessions)


def fact_email_engagement(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite and validate `odl.fact_email_engagement`: engagement metrics per email send."""
    return refresh_model(Run(spark, source_dir, lake_dir), facts.fact_email_engagement)


def fact_influencer_performance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite and validate `odl.fact_influencer_performance`: unit costs and ROI per post."""
    return refresh_model(
        Run(spark, source_dir, lake_dir), facts.fact_influencer_performance
    )


def mart_marketing_spend_daily(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_marketing_spend_daily` and warn about date gaps, which widen its rolling average windows."""
    return refresh_model(
        Run(spark, source_dir, lake_dir), marts.mart_marketing_spend_daily
    )


def mart_channel_performance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_channel_performance`: common measures for six channels per day and brand."""
    return refresh_model(
        Run(spark, source_dir, lake_dir), marts.mart_channel_performance
    )


def mart_campaign_performance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_campaign_performance`: daily spend, response and efficiency metrics per campaign."""
    return refresh_model(
        Run(spark, source_dir, lake_dir), marts.mart_campaign_performance
    )


def mart_marketing_roas(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_marketing_roas`: return on ad spend based on site revenue, not platform-reported revenue."""
    return refresh_model(Run(spark, source_dir, lake_dir), marts.mart_marketing_roas)


def mart_funnel_metrics(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_funnel_metrics`: paid traffic drop-off from impression to purchase."""
    return refresh_model(Run(spark, source_dir, lake_dir), marts.mart_funnel_metrics)


def mart_marketing_summary(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_marketing_summary`: channel mix, blended efficiency and growth per month and brand."""
    return refresh_model(Run(spark, source_dir, lake_dir), marts.mart_marketing_summary)


def mart_email_performance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_email_performance`: list health and revenue efficiency per email send."""
    return refresh_model(Run(spark, source_dir, lake_dir), marts.mart_email_performance)


def mart_influencer_roi(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `adl.mart_influencer_roi`: engagement, click and revenue efficiency per post."""
    return refresh_model(Run(spark, source_dir, lake_dir), marts.mart_influencer_roi)


def approx_monthly_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct visitors and sessions per month and brand, with totals. Much cheaper than exact counts."""
    return audience.approx_monthly_audience(WEB_SESSIONS.read(spark, source_dir))


def session_conversion_model(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    score_from: date = date(2026, 5, 1),
    retrain: bool = False,
) -> DataFrame:
    """Score sessions on or after `score_from` with a conversion model trained on earlier sessions.

    The model is saved to the lake and reused by later runs with the same cutoff date unless `retrain` is set. The
    manifest records its ROC AUC on the scored sessions.
    """
    run = Run(spark, source_dir, lake_dir)
    model_name = "session_conversion_model"
    labeled_df = conversion.add_conversion_label(run.rows(WEB_SESSIONS))
    is_training_row = col("date_nk") < date_literal(score_from)

    last_manifest = run.lake.latest_manifest(model_name)
    if (
        last_manifest
        and last_manifest["trained_before"] == str(score_from)
        and not retrain
    ):
        model_dir = last_manifest["folder"]
    else:
        model_dir = f"models/{model_name}/{run.lake.run_id}"
        conversion.train(labeled_df.filter(is_training_row)).save(
            f"{run.lake.root}/{model_dir}"
        )
    model = LogisticRegressionModel.load(f"{run.lake.root}/{model_dir}")

    scores_table = run.lake.table("adl/session_conversion_scores")
    scored_df = conversion.score(labeled_df.filter(~is_training_row), model)
    scores_table.replace(
        scored_df.select("session_id", "brand", "date_nk", "converted", "probability")
    )
    auc = conversion.area_under_roc(scores_table.read())
    run.lake.write_manifest(
        model_name, folder=model_dir, trained_before=score_from, area_under_roc=auc
    )
    return scores_table.read()
