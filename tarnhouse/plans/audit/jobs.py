"""The audit jobs. Each reads the raw tables in `source_dir` and writes to the lake in `lake_dir`."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, substring_index, trunc

from tarnhouse.operators.combining import union_all
from tarnhouse.operators.ranking import latest
from tarnhouse.plans.audit import chains, costs, file_sync, lineage, loads, transfers
from tarnhouse.plans.opendata.silver import BRONZE_SOURCES
from tarnhouse.plans.run import Run
from tarnhouse.sources.drives import get_inventory_files, scan_drives
from tarnhouse.sources.raw import FEED_RECORDS, STORED_FILES
from tarnhouse.sources.scratch import materialise
from tarnhouse.sources.tally import Tally


def ingestion_manifests(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one manifest per feed and day, covering every landed record.

    Manifests are written as JSON partitioned by feed and month, one line per date, to avoid many small files.
    """
    run = Run(spark, source_dir, lake_dir)
    manifests = materialise(loads.build_load_manifests(run.rows(FEED_RECORDS)))
    partitioned = manifests.withColumn(
        "month", trunc("ingest_date", "month")
    ).repartition("feed", "month")
    sorted_manifests = partitioned.sortWithinPartitions("feed", "month", "ingest_date")
    run.lake.write_documents("audit/load_manifests", sorted_manifests, "feed", "month")
    return manifests


def bronze_load_breakdown(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report each bronze load's licence and counts by record type, flagging missing types such as runways or postcodes.

    Each load's manifest is written as JSON, partitioned by source and date.
    """
    run = Run(spark, source_dir, lake_dir)
    sources = [source for source in BRONZE_SOURCES if source.breakdown]
    manifests = materialise(
        union_all(
            loads.build_load_breakdown(
                source, run.rows(source.raw_table), run.rows(source)
            )
            for source in sources
        )
    )
    run.lake.write_documents(
        "audit/load_breakdowns", manifests, "source", "ingest_date"
    )
    items = explode("breakdown").alias("item", "record_count")
    return manifests.select(
        "source",
        "ingest_date",
        items,
        "total_records",
        "status",
        "lacks_record_type",
        "licence",
    )


def drive_sync(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    drives: dict[str, str] | None = None,
) -> DataFrame:
    """Copy new and changed files from the drives to the store, record an invoice for each, and return the sync plan.

    Files are read from the inventory, or from the filesystem if `drives` maps drive names to directories.
    """
    run = Run(spark, source_dir, lake_dir)
    files = _load_drive_files(run, drives, file_sync.SYNCED_FILE_GLOBS)
    plan = materialise(
        file_sync.build_sync_plan(
            files, file_sync.get_stored_hashes(run.rows(STORED_FILES), run.lake)
        )
    )
    file_sync.transfer_changed_files(files, plan, run.lake)
    return plan.drop("modified_at")


def receipt_archive(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    drives: dict[str, str] | None = None,
) -> DataFrame:
    """Deduplicate receipts across drives, archive those not already stored, and report conflicting copies."""
    run = Run(spark, source_dir, lake_dir)
    files = _load_drive_files(run, drives, [file_sync.RECEIPTS_GLOB])
    plan = file_sync.build_archive_plan(
        files, file_sync.get_stored_hashes(run.rows(STORED_FILES), run.lake)
    )
    metrics = Tally()
    plan = materialise(
        metrics.watch(plan, unique=F.count("*"), uploaded=count_if("uploaded"))
    )
    file_sync.copy_to_store(files, plan.filter("uploaded"), run.lake)
    run.lake.write_manifest("receipt_archive", **metrics.totals())
    with_filenames = plan.withColumn(
        "object_key", substring_index("object_key", "/", -1)
    )
    return with_filenames.withColumnsRenamed(
        {"object_key": "filename", "volume": "source_volume"}
    )


def _load_drive_files(
    run: Run, drives: dict[str, str] | None, patterns: Sequence[str]
) -> DataFrame:
    return (
        scan_drives(run.spark, drives, patterns)
        if drives
        else get_inventory_files(run.rows(STORED_FILES))
    )


def transfer_ledger(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild and store every invoice from its out-of-order events, and write alerts for those out of retries.

    Each event's time, status and detail are stored as a separate row in `audit/transfer_histories`.
    """
    run = Run(spark, source_dir, lake_dir)
    run.ensure_stored(transfers.transfer_histories)
    invoices = run.publish(transfers.transfer_invoices)
    run.lake.write_documents("alerts/transfers", transfers.build_alerts(invoices))
    return invoices


def transfer_batch_receipts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write an itemised JSON receipt for every transfer session, and return the totals per session."""
    run = Run(spark, source_dir, lake_dir)
    invoices = materialise(
        run.rows(transfers.transfer_invoices).select(
            "session", *transfers.RECEIPT_ITEM_COLUMNS
        )
    )
    run.lake.write_documents(
        "receipts/transfers", transfers.build_itemised_receipts(invoices)
    )
    return transfers.build_batch_receipts(invoices)


def hash_chain_verify(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Verify every audit chain, and write an alert with the first invalid block of each broken chain."""
    run = Run(spark, source_dir, lake_dir)
    results = materialise(chains.verify_chains(run.rows(STORED_FILES)))
    run.lake.write_documents("alerts/chains", results.filter(col("status") == "BROKEN"))
    return results


def latest_chain_blocks(
    spark: SparkSession, source_dir: str, count: int = 20
) -> DataFrame:
    """Return the latest blocks of every audit chain, with the chain's length."""
    return chains.get_latest_blocks(STORED_FILES.read(spark, source_dir), count)


def budget_status(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    budget: Decimal = costs.MONTHLY_BUDGET_USD,
) -> DataFrame:
    """Compute each account's month-to-date spend, store its latest status, and write an alert if it is not healthy."""
    run = Run(spark, source_dir, lake_dir)
    daily_status = materialise(
        costs.compute_budget_status(run.rows(costs.CLOUD_COSTS), budget)
    )
    status_table = run.lake.table("audit/budget_status")
    status_table.replace(latest(daily_status, ["account"], ["cost_date"]))
    run.lake.write_documents(
        "alerts/budget", status_table.read().filter(col("status") != "HEALTHY")
    )
    return daily_status


def work_session_analytics(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the silver table of compute sessions, with the value generated per token."""
    return Run(spark, source_dir, lake_dir).publish(costs.work_session_analytics)


def model_lineage_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each registered model's transitive dependency counts, and whether it is in a cycle or carries PII."""
    return Run(spark, source_dir).rows(lineage.model_lineage)
