"""Lineage from the model registry: rebuild impact analysis and PII propagation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, explode, least

from tarnhouse.functions.parsing import is_non_empty, null_to_false, or_zero
from tarnhouse.operators.numbering import add_row_numbers
from tarnhouse.operators.ranking import latest
from tarnhouse.operators.reach import summarise_ancestors
from tarnhouse.plans.model import view
from tarnhouse.sources.feeds import ARRIVAL_ORDER, Feeds
from tarnhouse.sources.scratch import materialise


@view(
    Feeds(
        model_specs="struct<name string, layer string, depends_on array<string>, contains_pii boolean>"
    )
)
def model_lineage(records: DataFrame) -> DataFrame:
    """Count each registered model's transitive upstream and downstream models, ignoring unregistered dependencies."""
    specs = records.select(*ARRIVAL_ORDER, "model_specs.*").filter(is_non_empty("name"))
    # PII models get the lowest node IDs, so a model inherits PII if its lowest-numbered ancestor is one of them.
    models = add_row_numbers(
        latest(specs, ["name"], ARRIVAL_ORDER),
        [desc("contains_pii"), "name"],
        "node",
        start=0,
    )
    model_count, pii_model_count = models.agg(
        count("*"), count_if("contains_pii")
    ).first()

    dependencies = models.select(
        col("node").alias("target"), explode("depends_on").alias("name")
    )
    edges = materialise(
        dependencies.join(models, "name").select(col("node").alias("source"), "target")
    )
    upstream = summarise_ancestors(edges, model_count)
    downstream = summarise_ancestors(
        edges.toDF("target", "source"), model_count
    ).selectExpr("node", "ancestors AS fed")
    return (
        models.join(upstream, "node", "left")
        .join(downstream, "node", "left")
        .select(
            col("name").alias("model"),
            "layer",
            or_zero("ancestors").alias("upstream_count"),
            or_zero("fed").alias("downstream_count"),
            or_zero("max_hops").alias("max_hops"),
            null_to_false("in_cycle").alias("in_cycle"),
            (least("node", "lowest_ancestor") < pii_model_count).alias("carries_pii"),
        )
    )
