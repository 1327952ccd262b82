"""Parse JSON records from the landing table using a payload schema per feed."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, struct, when

from tarnhouse.functions.json_text import parse_json_object
from tarnhouse.sources.raw import to_ddl
from tarnhouse.sources.tally import Tally

# Ingestion order, which determines the record to keep when deduplicating by key.
ARRIVAL_ORDER = ("ingested_at", "record_id")

# Lineage columns linking a row to its landing record, and the subset required when the row is serialised as JSON.
LANDING_COLUMNS = ("record_id", "ingest_date", "ingested_at")
LANDING_FIELDS = "record_id bigint, ingested_at timestamp_ntz"


def build_string_struct(field_names: Iterable[str]) -> str:
    """Return the DDL type of a struct with a string field for each name."""
    return f"struct<{to_ddl(dict.fromkeys(field_names, 'string'))}>"


class Feeds:
    """One or more feeds in the landing table, each with the DDL type of its payload."""

    def __init__(self, **payload_types: str) -> None:
        self.payload_types = payload_types

    def parse(self, feed_records_df: DataFrame) -> DataFrame:
        """Parse these feeds in a single scan, adding `ingest_date`, `is_readable` and one payload struct per feed.

        Each struct column is named after its feed and is null for records from other feeds.
        """
        payload_cols = [
            when(col("feed") == feed, parse_json_object("payload", payload_type)).alias(
                feed
            )
            for feed, payload_type in self.payload_types.items()
        ]
        parsed_df = feed_records_df.filter(
            col("feed").isin(*self.payload_types)
        ).select(
            "record_id",
            "feed",
            "subject",
            "payload",
            "ingested_at",
            col("ingested_at").cast("date").alias("ingest_date"),
            # The generator stops predicate pushdown from duplicating the parsing in every filter on a payload field.
            inline(array(struct(*payload_cols))),
        )
        return parsed_df.withColumn(
            "is_readable",
            reduce(or_, [col(feed).isNotNull() for feed in self.payload_types]),
        )

    def readable(
        self, feed_records_df: DataFrame, metrics: Tally | None = None
    ) -> DataFrame:
        """Return the parsed records whose payload is a JSON object. Malformed records are counted in `metrics`."""
        parsed_df = self.parse(feed_records_df)
        if metrics:
            malformed_counts = {
                f"unreadable_{feed}": count_if(
                    (col("feed") == feed) & ~col("is_readable")
                )
                for feed in self.payload_types
            }
            parsed_df = metrics.watch(parsed_df, **malformed_counts)
        return parsed_df.filter("is_readable").drop("is_readable")
