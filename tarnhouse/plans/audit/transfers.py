"""The transfer ledger. Each file transfer is tracked by an *invoice*, whose state changes arrive as sequenced events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tarnhouse.functions.parsing import or_zero, parse_time
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.operators.ranking import earliest_per_key
from tarnhouse.plans.model import StoredModel, view
from tarnhouse.sources.feeds import ARRIVAL_ORDER, Feeds

DEFAULT_MAX_RETRY = 3
INVOICES_PER_PAGE = 1_000

RECEIPT_ITEM_COLUMNS = ("invoice_id", "source", "destination", "status", "size_bytes")

TRANSFER_FEEDS = Feeds(
    transfers="""struct<invoice_id string, session string, source string, destination string, size_bytes bigint,
        max_retry int, seq bigint, status string, `timestamp` string, detail string>"""
)


@view(TRANSFER_FEEDS)
def transfer_events(records: DataFrame) -> DataFrame:
    """Return the events with a non-null `invoice_id`, `seq` and `status`, including duplicates."""
    return records.select(*ARRIVAL_ORDER, "transfers.*").dropna(
        subset=["invoice_id", "seq", "status"]
    )


def histories_from(events: DataFrame) -> DataFrame:
    """Deduplicate events on `invoice_id` and `seq`, keeping the earliest arrival, and add the parsed event `time`."""
    return earliest_per_key(events, ["invoice_id", "seq"], ARRIVAL_ORDER).withColumn(
        "time", parse_time("timestamp")
    )


def build_invoices(events: DataFrame) -> DataFrame:
    """Aggregate events into each invoice's current state and status `history`. Events are ordered by `seq` only.

    An invoice whose last event is a failure is 'ALERTED' once it has failed `max_retry` times.
    """
    return _aggregate_invoice_state(histories_from(events))


def _aggregate_invoice_state(events: DataFrame) -> DataFrame:
    is_failed = col("status") == "FAILED"
    invoice_fields = struct(
        "session", "source", "destination", "size_bytes", "max_retry", "time"
    )
    aggregated = events.groupBy("invoice_id").agg(
        min_by(invoice_fields, "seq").alias("first"),
        max_by(struct("status", "time"), "seq").alias("last"),
        count_if(is_failed).cast("int").alias("attempts"),
        max_by("detail", when(is_failed, col("seq"))).alias("error"),
        sort_array(collect_list(struct("seq", "status")))["status"].alias("history"),
    )

    last_status = col("last.status")
    max_retry = coalesce("first.max_retry", lit(DEFAULT_MAX_RETRY))
    retries_exhausted = (last_status == "FAILED") & (col("attempts") >= max_retry)
    return aggregated.select(
        "invoice_id",
        "first.session",
        "first.source",
        "first.destination",
        or_zero("first.size_bytes").alias("size_bytes"),
        max_retry.alias("max_retry"),
        col("first.time").alias("created_at"),
        col("last.time").alias("updated_at"),
        "attempts",
        "error",
        when(retries_exhausted, "ALERTED").otherwise(last_status).alias("status"),
        when(last_status == "COMPLETED", concat(lit("RCPT-"), "invoice_id")).alias(
            "receipt_id"
        ),
        "history",
    )


transfer_histories = StoredModel(
    "transfer_histories", histories_from, (transfer_events,), "audit"
)
transfer_invoices = StoredModel(
    "transfer_invoices", _aggregate_invoice_state, (transfer_histories,), "audit"
)


def build_alerts(invoices: DataFrame) -> DataFrame:
    """Return one alert for each invoice that has exhausted its retries."""
    return invoices.filter(col("status") == "ALERTED").select(
        "invoice_id",
        "session",
        "attempts",
        "max_retry",
        col("error").alias("reason"),
        col("updated_at").alias("alerted_at"),
    )


def build_batch_receipts(invoices: DataFrame) -> DataFrame:
    """Return one receipt per session. In-progress invoices count as neither completed nor failed."""
    is_completed = col("status") == "COMPLETED"
    return invoices.groupBy("session").agg(
        concat(lit("BATCH-"), "session", lit("-drive_sync")).alias("receipt_id"),
        count("*").alias("total_invoices"),
        count_if(is_completed).alias("completed"),
        count_if(col("status").isin("FAILED", "ALERTED")).alias("failed"),
        or_zero(F.sum(when(is_completed, col("size_bytes")))).alias(
            "total_bytes_transferred"
        ),
    )


def build_itemised_receipts(invoices: DataFrame) -> DataFrame:
    """Return receipts with their invoices. Large receipts are paginated so that no session has to fit in one row."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("session").alias("batch")
    receipts = build_batch_receipts(invoices)
    item = struct(*RECEIPT_ITEM_COLUMNS).alias("item")
    items = skew_aware_join(
        invoices.select(join_key, item), receipts.select(join_key, "*"), "batch"
    )
    page = (
        pmod(
            xxhash64("item.invoice_id"), ceil(col("total_invoices") / INVOICES_PER_PAGE)
        )
        + 1
    )
    pages = items.groupBy(*receipts.columns, page.alias("page"))
    return pages.agg(sort_array(collect_list("item")).alias("invoices"))
