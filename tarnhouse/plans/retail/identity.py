"""Identity resolution: cluster accounts that belong to the same person or household across brands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    substr,
    substring,
    when,
)

from tarnhouse.functions.keys import surrogate_key
from tarnhouse.functions.parsing import is_non_empty, trimmed
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.operators.graphs import connected_components
from tarnhouse.plans.model import view
from tarnhouse.sources.raw import CUSTOMER_HISTORY
from tarnhouse.sources.scratch import materialise

# Default values the shops use when a customer provides no email address.
PLACEHOLDER_EMAILS = ("none@shop.example",)

_KEY_LENGTH = 32


def _build_shared_contact_edges(versions: DataFrame) -> DataFrame:
    """Link accounts that share an email or phone. A star topology needs n - 1 edges for n accounts, not all pairs."""
    email = lower(trimmed("email"))
    phone = trimmed("phone")
    contact_keys = array(
        when(
            is_non_empty(email) & ~email.isin(*PLACEHOLDER_EMAILS),
            concat(lit("email:"), email),
        ),
        when(is_non_empty(phone), concat(lit("phone:"), phone)),
    )
    contacts = versions.select(
        col("node").alias("source"), explode(contact_keys).alias("contact")
    ).dropna()
    hub_nodes = contacts.groupBy("contact").agg(
        F.min("source").alias("target"), F.max("source").alias("last")
    )
    return contacts.join(
        materialise(hub_nodes.filter("target <> last").drop("last")), "contact"
    )


@view(CUSTOMER_HISTORY)
def customer_identity_clusters(history: DataFrame) -> DataFrame:
    """Assign each account to a cluster: its connected component over shared emails and phones, past or present."""
    versions = history.filter(col("customer_id").isNotNull())
    # Node IDs sort by surrogate key and embed the brand, so cluster counts can be computed from the edges alone.
    node_id = concat(surrogate_key("customer_id", "brand"), "brand")
    components = connected_components(
        _build_shared_contact_edges(versions.withColumn("node", node_id))
    )
    members = components.select(
        explode(array("node", "root")).alias("node"), "root"
    ).distinct()
    brand = substr("node", lit(_KEY_LENGTH + 1))
    cluster_counts = members.groupBy("root").agg(
        count("*").alias("accounts"), count_distinct(brand).alias("brands")
    )

    accounts = (
        versions.select("brand", "customer_id").distinct().withColumn("node", node_id)
    )
    return accounts.join(
        skew_aware_join(members, cluster_counts, "root"), "node", "left"
    ).select(
        "brand",
        "customer_id",
        substring("node", 1, _KEY_LENGTH).alias("customer_sk"),
        substring(coalesce("root", "node"), 1, _KEY_LENGTH).alias("cluster_sk"),
        coalesce("accounts", lit(1)).alias("cluster_accounts"),
        coalesce("brands", lit(1)).alias("cluster_brands"),
    )
