"""Platform running costs: cloud spend against the budget, and the efficiency of compute sessions."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, trunc, try_divide

from tarnhouse.functions.parsing import is_non_empty, parse_date, parse_number
from tarnhouse.functions.rules import first_match
from tarnhouse.operators.ranking import latest
from tarnhouse.plans.model import silver
from tarnhouse.plans.opendata.bronze import typed_bronze
from tarnhouse.sources.feeds import ARRIVAL_ORDER, LANDING_COLUMNS, Feeds

MONTHLY_BUDGET_USD = Decimal(63)

# The minimum fraction of the budget spent for each status. An account below every threshold is 'HEALTHY'.
BUDGET_THRESHOLDS = {
    "CRITICAL": Decimal("0.95"),
    "ALERT": Decimal("0.80"),
    "WARNING": Decimal("0.60"),
}

# Projections assume the longest month, so they never underestimate.
PROJECTED_DAYS = 31

CLOUD_COSTS = Feeds(
    cloud_costs="struct<`date` string, service string, amount_usd string>"
)
WORK_SESSIONS = Feeds(
    work_sessions="struct<session_id string, `date` string, tokens_spent bigint, value_generated bigint, status string>"
)


def compute_budget_status(records: DataFrame, budget: Decimal) -> DataFrame:
    """Compute month-to-date spend and budget status per account and billed day, using the latest restated amounts."""
    charges = records.select(
        *ARRIVAL_ORDER,
        col("subject").alias("account"),
        parse_date("cloud_costs.date").alias("cost_date"),
        "cloud_costs.service",
        parse_number("cloud_costs.amount_usd", "decimal(38,18)").alias("amount"),
    ).dropna(subset=["account", "cost_date", "amount"])
    latest_charges = latest(charges, ["account", "cost_date", "service"], ARRIVAL_ORDER)
    daily_costs = latest_charges.groupBy("account", "cost_date").agg(
        F.sum("amount").alias("amount")
    )
    month_to_date_window = Window.partitionBy(
        "account", trunc("cost_date", "month")
    ).orderBy("cost_date")

    spend = col("spend")
    days_elapsed = dayofmonth("cost_date")
    status_rules = [
        (spend >= threshold * budget, status)
        for status, threshold in BUDGET_THRESHOLDS.items()
    ]
    return daily_costs.withColumn(
        "spend", F.sum("amount").over(month_to_date_window)
    ).select(
        "account",
        "cost_date",
        spend.try_cast("decimal(22,2)").alias("current_spend_usd"),
        F.round(spend / budget, 4).cast("double").alias("spend_ratio"),
        days_elapsed.alias("days_elapsed"),
        (spend * PROJECTED_DAYS / days_elapsed)
        .try_cast("decimal(22,2)")
        .alias("projected_month_end_usd"),
        first_match(status_rules, "HEALTHY").alias("status"),
    )


@typed_bronze(WORK_SESSIONS)
def work_sessions(records: DataFrame) -> DataFrame:
    """Return every parseable compute session record."""
    return records.select(*LANDING_COLUMNS, "work_sessions.*")


@silver(work_sessions)
def work_session_analytics(sessions: DataFrame) -> DataFrame:
    """Return the latest record for each compute session, with the value generated per token."""
    valid_sessions = sessions.filter(is_non_empty("session_id"))
    return latest(valid_sessions, ["session_id"], ARRIVAL_ORDER).select(
        "session_id",
        parse_date("date").alias("session_date"),
        "tokens_spent",
        "value_generated",
        try_divide("value_generated", "tokens_spent").alias("efficiency_ratio"),
    )
