import hashlib
import json
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tarnhouse.plans.audit import chains, file_sync, jobs, transfers
from tarnhouse.sources.drives import get_inventory_files
from tarnhouse.sources.raw import FEED_RECORDS, STORED_FILES
from tests.comparing import assert_same_rows, values


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_documents(lake, folder):
    return lake.spark.read.json(f"{lake.root}/{folder}")


def add_files(landing, *files):
    rows = [
        dict(zip(("volume", "object_key", "body", "stored_sha256"), file, strict=False))
        for file in files
    ]
    landing.add(STORED_FILES, *rows, modified_at=datetime(2026, 6, 1))


def reference_verify_chain(blocks):
    """Verify a hash chain sequentially and return (status, block count, valid prefix length, first broken key)."""
    previous_hash = "0" * 64
    for valid_count, key in enumerate(sorted(blocks)):
        try:
            block = json.loads(blocks[key])
            stored_hash = block.pop("block_hash")
            is_valid = block[
                "previous_hash"
            ] == previous_hash and stored_hash == sha256(
                json.dumps(block, sort_keys=True)
            )
        except (TypeError, ValueError, KeyError):
            is_valid = False
        if not is_valid:
            return "BROKEN", len(blocks), valid_count, key
        previous_hash = stored_hash
    return "VALID" if blocks else "EMPTY", len(blocks), len(blocks), None


def make_chain_files(name, length):
    block_hash = "0" * 64
    for i in range(length):
        block = {"previous_hash": block_hash, "payload": {"memo": "café/\x7f", "n": i}}
        block_hash = sha256(json.dumps(block, sort_keys=True))
        body = json.dumps(
            {"block_hash": block_hash} | block, indent=i % 3, ensure_ascii=False
        )
        yield ["store", f"chains/{name}/BLOCK-{i:03d}.json", body]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("long_chain_blocks", [10, 10**9])
def test_chain_verification_matches_sequential_reference(
    spark, landing, small_tables, long_chain_blocks
):
    landing.copy(small_tables, STORED_FILES)
    # These chains are synthetic, and all but the first are deliberately corrupted.
    intact, tampered, missing_middle, missing_first, truncated, null_body = [
        list(make_chain_files(name, 40)) for name in "abcdef"
    ]
    tampered[7][2] = tampered[7][2].replace("café", "cafe")
    truncated[39][2], null_body[0][2] = truncated[39][2][:-1], None
    add_files(
        landing,
        *intact,
        *tampered,
        *missing_middle[:20],
        *missing_middle[21:],
        *missing_first[1:],
        *truncated,
        *null_body,
    )
    add_files(
        landing,
        ("store", "chains/g/_latest.json"),
        ("store", "chains/h"),
        ("drive", "chains/i/BLOCK-1.json"),
    )

    blocks_by_chain = defaultdict(dict)
    for file in pq.read_table(STORED_FILES.path(landing.dir)).to_pylist():
        match file["volume"], file["object_key"].split("/", 2):
            case "store", ["chains", chain, name]:
                blocks_by_chain[chain] |= (
                    {file["object_key"]: file["body"]}
                    if name.startswith("BLOCK-")
                    else {}
                )
    result_df = chains.verify_chains(
        STORED_FILES.read(spark, landing.dir), long_chain_blocks
    )
    assert_same_rows(
        result_df.collect(),
        [
            (chain, *reference_verify_chain(blocks))
            for chain, blocks in blocks_by_chain.items()
        ],
    )


def test_only_broken_chains_raise_an_alert(spark, landing, lake):
    add_files(
        landing, *make_chain_files("good", 2), *list(make_chain_files("bad", 2))[1:]
    )
    jobs.hash_chain_verify(spark, landing.dir, lake.root)
    assert values(read_documents(lake, "alerts/chains"), "first_broken_key") == [
        "chains/bad/BLOCK-001.json"
    ]


def test_sync_copies_only_changed_files_and_skips_completed_transfers(
    spark, landing, lake
):
    add_files(
        landing,
        ("a", "receipts/same.md", "same"),
        ("store", "receipts/same.md", "whatever", sha256("same")),
        ("a", "alerts/split.txt", "é"),
        ("b", "alerts/split.txt", "other"),
        ("a", "scratch/note.md", "not kept"),
    )
    jobs.drive_sync(spark, landing.dir, lake.root)
    rerun_df = jobs.drive_sync(spark, landing.dir, lake.root)

    assert values(rerun_df, "volume", "reason") == [
        ("a", "unchanged"),
        ("a", "unchanged"),
        ("b", "hash_mismatch"),
    ]
    assert values(
        lake.table(file_sync.OBJECT_STORE_PATH).read(), "volume", "content"
    ) == [("a", "é".encode()), ("b", b"other")]
    invoices_df = transfers.build_invoices(lake.table(file_sync.SYNC_EVENTS).read())
    assert [row[0] for row in invoices_df.select("history").collect()] == [
        ["INVOICED", "COMPLETED"]
    ] * 2
    assert values(
        read_documents(lake, "receipts/drive_sync"),
        "completed",
        "total_bytes_transferred",
    ) == [(2, 7)]


def test_file_modified_during_sync_fails_invoice_and_is_retried(spark, landing, lake):
    add_files(landing, ("a", "receipts/r.md", "as planned"))
    inventory_df = STORED_FILES.read(spark, landing.dir)
    files_df = get_inventory_files(inventory_df)
    plan_df = file_sync.build_sync_plan(
        files_df, file_sync.get_stored_hashes(inventory_df, lake)
    )
    file_sync.transfer_changed_files(
        files_df.withColumn("content", lit(b"changed")), plan_df, lake
    )
    jobs.drive_sync(spark, landing.dir, lake.root)

    (invoice,) = transfers.build_invoices(
        lake.table(file_sync.SYNC_EVENTS).read()
    ).collect()
    assert invoice.history == ["INVOICED", "FAILED", "INVOICED", "COMPLETED"]


def test_filesystem_scan_applies_same_path_patterns(spark, landing, tmp_path):
    drive = tmp_path / "my drive"
    matching_keys = (
        "alerts/a.txt",
        "governance/rule 1.md",
        "receipts/.c.md",
        "receipts/_b.md",
    )
    for key in (*matching_keys, "receipts/old/r.md", "receipts/r.MD"):
        (drive / key).parent.mkdir(parents=True, exist_ok=True)
        (drive / key).write_text(key)
    (drive / "receipts/empty.md").touch()
    plan_df = jobs.drive_sync(spark, landing.dir, drives={"usb": str(drive)})
    expected = [("usb", key, sha256(key)) for key in matching_keys]
    assert values(plan_df, "volume", "object_key", "sha256") == [
        *expected,
        ("usb", "receipts/empty.md", sha256("")),
    ]


def test_receipt_archive_is_idempotent(spark, landing, lake):
    add_files(
        landing,
        ("b", "receipts/r.md", "two\r\n"),
        ("a", "receipts/r.md", "one"),
        ("store", "receipts/r.md"),
    )
    for expected_uploads in (1, 0):
        archive_df = jobs.receipt_archive(spark, landing.dir, lake.root)
        assert archive_df.collect() == [
            ("r.md", "a", 2, 2, sha256("one"), 3, bool(expected_uploads))
        ]
        assert lake.latest_manifest("receipt_archive")["uploaded"] == expected_uploads
    assert values(lake.table(file_sync.OBJECT_STORE_PATH).read(), "content") == [b"one"]


def test_invoice_raises_alert_when_last_failure_exhausts_retries(spark, landing, lake):
    histories = {
        "spent": ["FAILED", "FAILED"],
        "recovered": ["FAILED", "FAILED", "COMPLETED"],
        "trying": ["FAILED"],
    }
    events = [
        {"invoice_id": invoice_id, "seq": seq, "status": status, "max_retry": 2}
        for invoice_id, history in histories.items()
        for seq, status in enumerate(history)
    ]
    landing.add_feed(
        "transfers",
        *reversed(events),
        *events,
        {"invoice_id": "spent", "seq": 1, "status": "COMPLETED"},
    )
    ledger_df = jobs.transfer_ledger(spark, landing.dir, lake.root)
    assert dict(values(ledger_df, "invoice_id", "history")) == histories
    assert values(ledger_df, "status") == ["ALERTED", "COMPLETED", "FAILED"]
    assert values(read_documents(lake, "alerts/transfers"), "invoice_id") == ["spent"]
    assert transfers.transfer_histories.read(lake).count() == 6


def test_receipt_pagination_preserves_all_invoices(spark, landing, lake):
    count = transfers.INVOICES_PER_PAGE * 2 + 1
    landing.add_feed(
        "transfers",
        *[
            {"invoice_id": str(n), "seq": 1, "status": "COMPLETED"}
            for n in range(count)
        ],
    )
    assert jobs.transfer_batch_receipts(spark, landing.dir, lake.root).collect() == [
        (None, None, count, count, 0, 0)
    ]
    pages = read_documents(lake, "receipts/transfers").collect()
    assert len(pages) == 3
    assert sorted(
        int(invoice.invoice_id) for page in pages for invoice in page.invoices
    ) == list(range(count))


def test_budget_thresholds_are_inclusive_and_use_unrounded_ratio(spark, landing, lake):
    amounts = {
        "HEALTHY": "37.799999",
        "WARNING": "37.8",
        "ALERT": "50.4",
        "CRITICAL": "59.85",
    }
    for account, amount in amounts.items():
        charges = [
            ("2026-05-31", "500"),
            ("2026-06-02", "999"),
            ("2026-06-02", amount),
            ("2026-06-02", "junk"),
        ]
        landing.add_feed(
            "cloud_costs",
            *[{"date": day, "amount_usd": usd} for day, usd in charges],
            subject=account,
        )
    jobs.budget_status(spark, landing.dir, lake.root)
    status_df = lake.table("audit/budget_status").read()
    assert values(status_df, "account", "status") == [
        (status, status) for status in sorted(amounts)
    ]
    assert values(read_documents(lake, "alerts/budget"), "account") == [
        "ALERT",
        "CRITICAL",
        "WARNING",
    ]


def test_manifests_are_partitioned_by_feed_with_utc_timestamp_ids(spark, landing, lake):
    record = {
        "record_id": 1,
        "subject": "s",
        "ingested_at": datetime(2026, 3, 8, 2, 30, 0, 999),
        "payload": "[]",
    }
    landing.add(FEED_RECORDS, record, feed="odd/name")
    jobs.ingestion_manifests(spark, landing.dir, lake.root)
    assert values(
        read_documents(lake, "audit/load_manifests"),
        "feed",
        "manifest_id",
        "distinct_subjects",
        "status",
    ) == [("odd/name", "ODD/NAME-20260308T023000Z", 0, "EMPTY")]


def test_load_breakdown_flags_missing_record_type_and_marks_unparseable_load_empty(
    spark, landing, lake
):
    landing.add_feed(
        "airports",
        {"ident": "A", "iso_country": "GB"},
        {"ident": "B", "iso_country": "FR"},
    )
    landing.add_feed("frequencies", {"id": "1"}, {"id": "1"})
    landing.add_feed("sites", "[]", day=2)
    breakdown_df = jobs.bronze_load_breakdown(spark, landing.dir, lake.root)
    assert values(
        breakdown_df,
        "item",
        "record_count",
        "total_records",
        "status",
        "lacks_record_type",
    ) == [
        ("airports", 1, 3, "OK", True),
        ("api_enrichments", 0, 0, "EMPTY", False),
        ("frequencies", 2, 3, "OK", True),
        ("runways", 0, 3, "OK", True),
        ("total_sites", 0, 0, "EMPTY", False),
    ]
    (document,) = read_documents(
        lake, "audit/load_breakdowns/*/source=airports/ingest_date=2026-06-01"
    ).collect()
    assert document.breakdown.runways == 0


def test_lineage_counts_distinct_models_and_propagates_pii_downstream(spark, landing):
    dependencies = {
        "raw": ["nowhere"],
        "clean": ["raw", "raw"],
        "a": ["clean", "b"],
        "b": ["a"],
        "alone": None,
    }
    specs = [
        {"name": name, "depends_on": upstream, "contains_pii": name == "clean"}
        for name, upstream in dependencies.items()
    ]
    landing.add_feed("model_specs", {"name": "alone", "depends_on": ["a"]}, *specs)
    assert sorted(
        jobs.model_lineage_closure(spark, landing.dir).drop("layer").collect()
    ) == [
        ("a", 3, 1, 2, True, True),
        ("alone", 0, 0, 0, False, False),
        ("b", 3, 1, 3, True, True),
        ("clean", 1, 2, 1, False, True),
        ("raw", 0, 3, 0, False, False),
    ]
