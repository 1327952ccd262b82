"""Conform shop drops (JSON records with platform-specific schemas) to the common history tables."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    count,
    create_map,
    explode,
    explode_outer,
    flatten,
    json_object_keys,
    lit,
    map_values,
    size,
    transform,
    when,
)

from tarnhouse.functions.json_text import is_json_object, parse_json_object
from tarnhouse.functions.keys import record_hash
from tarnhouse.functions.parsing import is_non_empty, null_to_empty, parse_as
from tarnhouse.functions.rules import first_match, translate_code
from tarnhouse.sources.feeds import build_string_struct
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.raw import HISTORY_TABLES, HistoryTable
from tarnhouse.specs import validate_choice, validate_fields, load_spec

LOG_COLUMNS = [
    "record_id",
    "feed",
    "brand",
    "source_system",
    "ingest_date",
    "outcome",
    "natural_key",
    "record_hash",
]


@dataclass(frozen=True)
class ShopDataset:
    """A source feed, its target history table, and each platform's mapping from column name to payload key."""

    feed: str
    history: HistoryTable
    payload_keys: dict[str, dict[str, str]]


def load_shop_datasets(spec_path: str | None = None) -> dict[str, ShopDataset]:
    """Load the platform registry's datasets, keyed by name, from `spec_path` or the packaged default."""
    registry = load_spec("shop_platforms.toml", spec_path)
    validate_fields("the platform registry", registry, {"feeds", "platforms"}, set())
    history_tables = {history.dataset: history for history in HISTORY_TABLES}
    datasets = {}
    for dataset_name, feed in registry["feeds"].items():
        validate_choice("a shop dataset", dataset_name, history_tables)
        history, payload_keys = history_tables[dataset_name], {}
        for platform, sections in registry["platforms"].items():
            key_overrides = sections.get(dataset_name, {})
            validate_fields(
                f"{platform} {dataset_name}", key_overrides, set(), set(history.content)
            )
            key_mapping = {
                column: key_overrides.get(column, column) for column in history.content
            }
            payload_keys[platform] = {
                column: key for column, key in key_mapping.items() if key
            }
        datasets[dataset_name] = ShopDataset(feed, history, payload_keys)
    return datasets


def _join_source_system(feed_records: DataFrame, brands: DataFrame) -> DataFrame:
    drops = feed_records.withColumns(
        {"brand": col("subject"), "ingest_date": col("ingested_at").cast("date")}
    )
    return drops.join(brands.select("brand", "source_system"), "brand", "left")


def _parse_payload(key_mapping: dict[str, str], columns: list[str]) -> Column:
    """Return a single-element array holding the payload's string values in column order, or a null if malformed."""
    payload = parse_json_object("payload", build_string_struct(key_mapping.values()))

    def extract_values(record: Column) -> Column:
        values = [
            record[key_mapping[column]] if column in key_mapping else lit(None)
            for column in columns
        ]
        return when(record.isNotNull(), array(*values))

    return transform(array(payload), extract_values)


def conform_drops(
    feed_records: DataFrame, brands: DataFrame, dataset: ShopDataset
) -> DataFrame:
    """Conform a dataset's drops to the history table schema and add a validation `outcome` to each.

    The outcome is 'loaded', or the first reason for rejection: 'unknown_brand', 'unreadable', 'no_key', 'bad_number'.
    Each record is parsed once, with the schema of its brand's platform.
    """
    history = dataset.history
    parsers = {
        platform: _parse_payload(keys, history.content)
        for platform, keys in dataset.payload_keys.items()
    }
    drops = _join_source_system(
        feed_records.filter(col("feed") == dataset.feed), brands
    )
    drops = drops.withColumn(
        "cells", explode_outer(translate_code("source_system", parsers))
    )

    raw_values = {
        name: col("cells")[position] for position, name in enumerate(history.content)
    }
    typed_df = drops.withColumns(
        {
            name: parse_as(raw_values[name], data_type)
            for name, data_type in history.fields
        }
    )
    cast_failures = [
        is_non_empty(raw_values[name]) & col(name).isNull()
        for name, data_type in history.fields
        if data_type != "string"
    ]
    outcome = first_match(
        [
            (col("source_system").isNull(), "unknown_brand"),
            (col("cells").isNull(), "unreadable"),
            (null_to_empty(history.id) == "", "no_key"),
            (reduce(or_, cast_failures, lit(False)), "bad_number"),
        ],
        default="loaded",
    )
    is_loaded = col("outcome") == "loaded"
    return typed_df.withColumn("outcome", outcome).select(
        "record_id",
        "feed",
        "outcome",
        when(is_loaded, col(history.id)).alias("natural_key"),
        when(is_loaded, record_hash(*history.content)).alias("record_hash"),
        when(~is_loaded, col("payload")).alias("rejected_payload"),
        *history.content,
        "brand",
        "source_system",
        "ingest_date",
        col("ingested_at").cast("string").alias("ingest_time"),
    )


def get_accepted_rows(conformed_df: DataFrame) -> DataFrame:
    """Return the accepted drops in the history table schema, with their source `record_id`."""
    accepted_df = conformed_df.filter(col("outcome") == "loaded")
    return accepted_df.drop(
        "feed", "outcome", "natural_key", "record_hash", "rejected_payload"
    )


def filter_final_outcomes(load_log: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the load log without the 'unknown_brand' rejections of brands that have since been registered."""
    retryable_outcomes = brands.select("brand", lit("unknown_brand").alias("outcome"))
    return load_log.join(retryable_outcomes, ["brand", "outcome"], "left_anti")


def detect_schema_drift(
    feed_records: DataFrame, brands: DataFrame, datasets: dict[str, ShopDataset]
) -> DataFrame:
    """Report 'unexpected' and 'missing' payload keys per feed and brand, relative to the platform's schema."""
    expected_keys_df = create_literal_df(
        feed_records.sparkSession,
        [
            (dataset.feed, platform, list(keys.values()))
            for dataset in datasets.values()
            for platform, keys in dataset.payload_keys.items()
        ],
        "feed string, source_system string, expected array<string>",
    )
    feeds = [dataset.feed for dataset in datasets.values()]
    drops = _join_source_system(feed_records.filter(col("feed").isin(feeds)), brands)
    drops = drops.join(broadcast(expected_keys_df), ["feed", "source_system"])

    differences = create_map(
        lit("unexpected"),
        array_except("sent", "expected"),
        lit("missing"),
        array_except("expected", "sent"),
    )
    # Drift is rare, so only records with key differences are reparsed to check that they are well-formed JSON.
    has_drift = when(
        size(flatten(map_values("differences"))) > 0, is_json_object("payload")
    )
    return (
        drops.withColumn("sent", json_object_keys("payload"))
        .withColumn("differences", differences)
        .select(
            "feed",
            "brand",
            "ingest_date",
            explode(when(has_drift, col("differences"))).alias("drift", "keys"),
        )
        .withColumn("payload_key", explode("keys"))
        .groupBy("feed", "brand", "payload_key", "drift")
        .agg(
            count("*").alias("records"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )
