"""Approximate audience sizes from HyperLogLog (HLL) sketches, merged across months and brands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    when,
    xxhash64,
)

from tarnhouse.functions.parsing import or_zero
from tarnhouse.operators.combining import union_all
from tarnhouse.plans.model import view
from tarnhouse.sources.raw import WEB_SESSIONS

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _build_hll_sketch(id_col: Column) -> Column:
    # Hash the ID first: HLL sketches ignore empty strings, which are valid IDs here.
    return hll_sketch_agg(when(id_col.isNotNull(), xxhash64(id_col)), HLL_LG_CONFIG_K)


@view(WEB_SESSIONS)
def approx_monthly_audience(web_sessions: DataFrame) -> DataFrame:
    """Estimate distinct visitors and sessions per month and brand, with subtotals and a grand total.

    Rolled-up dimensions are null. Sessions are scanned once, and the shuffle carries sketches rather than raw IDs.
    Totals are computed by merging those sketches.
    """
    id_cols = {
        "approx_visitors": col("user_pseudo_id"),
        "approx_sessions": col("session_id"),
        "approx_converting_sessions": when(col("transactions") > 0, col("session_id")),
    }
    sketches = web_sessions.groupBy(
        trunc("date_nk", "month").alias("month_start"), "brand"
    ).agg(
        count("*").alias("session_rows"),
        *[_build_hll_sketch(column).alias(name) for name, column in id_cols.items()]
    )
    aggs = [
        or_zero(F.sum("session_rows")).alias("session_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in id_cols
        ],
    ]
    grouping_sets = [["month_start", "brand"], ["month_start"], ["brand"]]
    return union_all(
        [
            sketches.groupingSets(grouping_sets, "month_start", "brand").agg(*aggs),
            sketches.agg(*aggs),
        ]
    )
