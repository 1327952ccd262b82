"""Incremental sync from the drives to the object store. Files are compared by hash; only new or changed ones move.

The store's state is the inventory of the store volume, overridden by the copies that these jobs write to the lake.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from tarnhouse.functions.rules import first_match, matches_any_glob
from tarnhouse.operators.combining import union_all
from tarnhouse.operators.ranking import first_per_key
from tarnhouse.plans.audit import transfers
from tarnhouse.sources.drives import STORE_VOLUME
from tarnhouse.sources.lake import Lake

# Glob patterns for the drive files to sync.
RECEIPTS_GLOB = "receipts/*.md"
SYNCED_FILE_GLOBS = (
    "ledger-live/*.json",
    "governance/*.md",
    RECEIPTS_GLOB,
    "alerts/*.*",
)

CONTENT_TYPES = {".json": "application/json", ".md": "text/markdown"}

OBJECT_STORE_PATH = "store/objects"
SYNC_EVENTS = "audit/sync_events"

_FILE_KEY = ["volume", "object_key"]


def _hash_matching_files(files: DataFrame, *patterns: str) -> DataFrame:
    return files.filter(matches_any_glob("object_key", patterns)).select(
        *_FILE_KEY,
        sha2("content", 256).alias("sha256"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        "modified_at",
    )


def get_stored_hashes(stored_files: DataFrame, lake: Lake) -> DataFrame:
    """Return the latest recorded hash for each stored `object_key`. Ties within a run go to the first drive by name."""
    objects = stored_files.filter(col("volume") == STORE_VOLUME).select(
        "object_key", "stored_sha256"
    )
    if lake.table(OBJECT_STORE_PATH).exists():
        versions = union_all(
            [objects, lake.table(OBJECT_STORE_PATH).read().drop("content")]
        )
        objects = first_per_key(
            versions, ["object_key"], [desc_nulls_last("run_id"), asc("volume")]
        )
    return objects.select("object_key", "stored_sha256", lit(True).alias("is_stored"))


def build_sync_plan(files: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Return each file to sync with the `reason` to copy it, or 'unchanged'. A stored object with no hash is stale."""
    content_type = first_match(
        [
            (col("object_key").endswith(suffix), mime_type)
            for suffix, mime_type in CONTENT_TYPES.items()
        ],
        "application/octet-stream",
    )
    reason = first_match(
        [
            (col("is_stored").isNull(), "missing_in_s3"),
            (col("stored_sha256") == col("sha256"), "unchanged"),
        ],
        "hash_mismatch",
    )
    hashed = _hash_matching_files(files, *SYNCED_FILE_GLOBS)
    joined = hashed.join(stored_hashes, "object_key", "left")
    return joined.select(
        *hashed.columns, content_type.alias("content_type"), reason.alias("reason")
    )


def build_archive_plan(files: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Deduplicate receipts by name, keeping the first drive's copy. `uploaded` is set unless the stored hash matches."""
    receipts = (
        _hash_matching_files(files, RECEIPTS_GLOB)
        .groupBy("object_key")
        .agg(
            F.min(struct("volume", "sha256", "size_bytes")).alias("first"),
            count("*").alias("copies"),
            count_distinct("sha256").alias("distinct_contents"),
        )
    )
    return receipts.join(stored_hashes, "object_key", "left").select(
        "object_key",
        "first.volume",
        "copies",
        "distinct_contents",
        "first.sha256",
        "first.size_bytes",
        (~col("stored_sha256").eqNullSafe(col("first.sha256"))).alias("uploaded"),
    )


def copy_to_store(files: DataFrame, selected_files: DataFrame, lake: Lake) -> DataFrame:
    """Copy the selected files to the store with the hash of the copied content, and read the copies back."""
    copies = files.select(*_FILE_KEY, "content").join(
        selected_files, _FILE_KEY, "left_semi"
    )
    metadata_columns = {
        "stored_sha256": sha2("content", 256),
        "run_id": lit(lake.run_id),
    }
    lake.table(OBJECT_STORE_PATH).append(copies.withColumns(metadata_columns))
    return lake.table(OBJECT_STORE_PATH).read_last_append()


def transfer_changed_files(files: DataFrame, plan: DataFrame, lake: Lake) -> None:
    """Create an invoice for each new or changed file in the plan, copy and verify it, and write the session receipt.

    An invoice identifies one version of one file, so a restart skips transfers that an earlier run completed.
    """
    ledger = lake.table(SYNC_EVENTS)
    file_version = to_json(struct(*_FILE_KEY, "sha256", "modified_at"))
    pending = plan.filter(col("reason") != "unchanged").withColumn(
        "invoice_id", concat(lit("TXN-"), md5(file_version))
    )
    last_seq = 0
    if snapshot := ledger.snapshot():
        last_seq = snapshot.number
        pending = pending.join(
            ledger.read().filter(col("status") == "COMPLETED"),
            "invoice_id",
            "left_anti",
        )

    ledger.append(
        _build_transfer_events(
            pending, lake, last_seq + 1, lit("INVOICED"), col("reason")
        )
    )
    copies = copy_to_store(files, pending, lake).select(
        *_FILE_KEY, sha2("content", 256).alias("copied_sha256")
    )

    hash_matches = col("copied_sha256") == col("sha256")
    status = when(hash_matches, "COMPLETED").otherwise("FAILED")
    detail = when(hash_matches, "hash verified").otherwise(
        "the copy is missing or has another hash"
    )
    ledger.append(
        _build_transfer_events(
            pending.join(copies, _FILE_KEY, "left"), lake, last_seq + 2, status, detail
        )
    )
    lake.write_documents(
        "receipts/drive_sync",
        transfers.build_itemised_receipts(ledger.read_last_append()),
    )


def _build_transfer_events(
    invoices: DataFrame, lake: Lake, seq: int, status: Column, detail: Column
) -> DataFrame:
    """Build transfer events with the schema that `transfers.build_invoices` expects."""
    run_time = lit(lake.run_time.isoformat())
    return invoices.select(
        run_time.cast("timestamp_ntz").alias("ingested_at"),
        xxhash64("invoice_id", lit(seq)).alias("record_id"),
        "invoice_id",
        lit(lake.run_id).alias("session"),
        concat_ws("/", *_FILE_KEY).alias("source"),
        concat_ws("/", lit(STORE_VOLUME), "object_key").alias("destination"),
        "size_bytes",
        lit(transfers.DEFAULT_MAX_RETRY).alias("max_retry"),
        lit(seq).cast("bigint").alias("seq"),
        status.alias("status"),
        run_time.alias("timestamp"),
        detail.alias("detail"),
    )
