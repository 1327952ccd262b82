from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tarnhouse.errors import SPARK_ERRORS
from tarnhouse.operators.numbering import add_row_numbers_in_read_order
from tarnhouse.operators.upsert import upsert
from tarnhouse.sources import files
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise, released_afterwards
from tarnhouse.sources.tally import Tally
from tests.comparing import values

MAY = date(2026, 5, 1)
JUNE = date(2026, 6, 1)
JULY = date(2026, 7, 1)


def test_failed_write_leaves_existing_table_intact(spark, lake):
    table = lake.table("odl/numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('stopped')) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises(SPARK_ERRORS):
            write(failing_df)
    assert values(table.read(), "id") == [0, 1, 2]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, lake):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    table = lake.table("odl/numbers")
    assert table.replace(df).rows_written == table.read().count() == 60_000
    assert (
        add_row_numbers_in_read_order(df, spark_partition_id(), "n", start=0)
        .filter("n = id")
        .count()
        == 60_000
    )


def test_overwriting_table_from_itself_keeps_previous_snapshot_readable(spark, lake):
    table = lake.table("odl/numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == (
        [0, 1, 2],
        [1, 2],
    )
    assert values(spark.read.parquet(*table.retired_folders()), "id") == [0, 1, 2]


def test_empty_result_overwrites_table_unless_keep_if_empty(spark, lake):
    table = lake.table("odl/numbers")
    table.replace(spark.range(2))
    assert table.replace(spark.range(0), keep_if_empty=True).status == "EMPTY"
    assert table.read().count() == 2
    table.replace(spark.range(0))
    assert table.read().count() == 0


def test_reading_missing_table_requires_schema(lake):
    assert lake.table("odl/none").read("id int").dtypes == [("id", "int")]
    with pytest.raises(FileNotFoundError):
        lake.table("odl/none").read()


def test_append_new_is_idempotent(spark, lake):
    table = lake.table("rdl/numbers")
    assert [
        table.append_new(spark.range(end), ["id"]).rows_written for end in (2, 2, 3)
    ] == [2, 0, 1]
    assert (values(table.read(), "id"), values(table.read_last_append(), "id")) == (
        [0, 1, 2],
        [2],
    )


def test_upsert_moves_keys_across_partitions_and_rewrites_only_changed_partitions(
    spark, lake
):
    def upsert_rows(*rows):
        updates_df = create_literal_df(
            spark, rows, "id string, version int, month date, was_paid boolean"
        )
        return upsert(
            table,
            updates_df,
            ["id"],
            ["version"],
            ever_true=["was_paid"],
            keys_move=True,
        )

    table = lake.table("odl/orders", "month")
    upsert_rows(("stays", 5, MAY, True), ("moves", 1, JUNE, True))
    may_files = [path for path in table.read().inputFiles() if str(MAY) in path]

    updates = [
        ("moves", 2, JULY, False),
        ("stays", 4, JULY, False),
        ("new", 1, JULY, False),
    ]
    assert [upsert_rows(*updates).rows_written, upsert_rows(*updates).rows_written] == [
        2,
        0,
    ]
    assert values(table.read(), "id", "version", "month", "was_paid") == [
        ("moves", 2, JULY, True),
        ("new", 1, JULY, False),
        ("stays", 5, MAY, True),
    ]
    assert may_files and set(may_files) < set(table.read().inputFiles())


def test_metrics_are_complete_when_spark_prunes_observed_plan(spark, lake):
    collector = Tally()
    observed_df = collector.watch(spark.range(10), seen=F.count("*"))
    lake.table("odl/nothing").replace(observed_df.filter(lit(False)))
    assert collector.totals() == {"seen": 10}


def test_context_manager_cleans_up_only_its_own_scratch_tables(spark):
    outer_file = materialise(spark.range(1)).inputFiles()[0]
    with released_afterwards():
        inner_file = materialise(spark.range(1)).inputFiles()[0]
    assert files.exists(spark, outer_file) and not files.exists(spark, inner_file)


def test_write_documents_is_idempotent(spark, lake):
    for count in (2, 2, 3):
        Lake(spark, lake.root).write_documents("alerts/numbers", spark.range(count))
    assert values(spark.read.json(f"{lake.root}/alerts/numbers"), "id") == [0, 1, 2]
