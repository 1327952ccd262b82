"""Audit hash chains: `chains/<chain>/` folders in the store, where each JSON block holds the previous block's hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    lit,
    split_part,
    struct,
    when,
)

from tarnhouse.functions.json_text import canonical_sha256, parse_json_object
from tarnhouse.functions.parsing import null_to_false
from tarnhouse.functions.rules import first_match
from tarnhouse.operators.numbering import rank_in_groups
from tarnhouse.operators.ranking import top_k_per_key
from tarnhouse.sources.drives import STORE_VOLUME
from tarnhouse.sources.scratch import materialise

# The expected `previous_hash` of the first block in a chain.
GENESIS_HASH = "0" * 64

_BLOCK_HEADER_SCHEMA = (
    "struct<block_number bigint, previous_hash string, block_hash string>"
)


def _list_chain_objects(stored_files: DataFrame) -> DataFrame:
    """Return every object in a chain folder with its `chain` name and `is_block`, which is false for marker files."""
    key = col("object_key")
    in_chain = (
        (col("volume") == STORE_VOLUME)
        & key.startswith("chains/")
        & key.like("chains/%/%")
    )
    objects = stored_files.filter(in_chain).withColumn(
        "chain", split_part(key, lit("/"), lit(2))
    )
    is_block = key.startswith(
        concat(lit("chains/"), "chain", lit("/BLOCK-"))
    ) & key.endswith(".json")
    return objects.select("chain", "object_key", "body", is_block.alias("is_block"))


def _count_blocks_per_chain(objects: DataFrame) -> DataFrame:
    return objects.groupBy("chain").agg(count_if("is_block").alias("total_blocks"))


def verify_chains(
    stored_files: DataFrame, large_chain_threshold: int | None = None
) -> DataFrame:
    """Classify each chain as 'VALID', 'EMPTY' or 'BROKEN', with its first invalid block and the block count before it.

    A block is valid if its computed hash equals its `block_hash` and its `previous_hash` matches the preceding block
    in key order. Blocks are hashed independently, and the links of a long chain are checked across many tasks rather
    than sequentially in one.
    """
    objects = _list_chain_objects(stored_files)
    parsed = objects.filter("is_block").withColumn(
        "header", parse_json_object("body", _BLOCK_HEADER_SCHEMA)
    )
    hash_matches = col("header.block_hash") == canonical_sha256(
        "body", without_key="block_hash"
    )
    blocks = materialise(
        parsed.select(
            "chain",
            "object_key",
            "header.previous_hash",
            "header.block_hash",
            hash_matches.alias("is_intact"),
        )
    )

    order_by = [asc("object_key")]
    lag_columns = {"link": "block_hash"}
    ranked = rank_in_groups(
        blocks,
        ["chain"],
        order_by,
        "position",
        "length",
        large_chain_threshold,
        previous=lag_columns,
    )
    expected_previous_hash = when(col("position") == 1, GENESIS_HASH).otherwise(
        col("link")
    )
    is_valid = null_to_false(
        col("is_intact") & (col("previous_hash") == expected_previous_hash)
    )
    first_invalid = (
        ranked.filter(~is_valid)
        .groupBy("chain")
        .agg(F.min(struct("position", "object_key")).alias("first_bad"))
    )

    status = first_match(
        [(col("total_blocks") == 0, "EMPTY"), (col("first_bad").isNull(), "VALID")],
        "BROKEN",
    )
    return (
        _count_blocks_per_chain(objects)
        .join(first_invalid, "chain", "left")
        .select(
            "chain",
            status.alias("status"),
            "total_blocks",
            coalesce(col("first_bad.position") - 1, "total_blocks").alias(
                "valid_blocks"
            ),
            col("first_bad.object_key").alias("first_broken_key"),
        )
    )


def get_latest_blocks(stored_files: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` blocks of each chain with their unverified headers. `recency` is 1 for the latest."""
    objects = _list_chain_objects(stored_files)
    latest_blocks = top_k_per_key(
        objects.filter("is_block"), ["chain"], [desc("object_key")], count, "recency"
    )
    enriched = latest_blocks.withColumn(
        "header", parse_json_object("body", _BLOCK_HEADER_SCHEMA)
    ).join(_count_blocks_per_chain(objects), "chain")
    return enriched.select("chain", "recency", "object_key", "total_blocks", "header.*")
