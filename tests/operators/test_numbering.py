import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tarnhouse.operators.numbering import add_row_numbers, rank_in_groups
from tarnhouse.operators.ranking import latest, latest_values, top_k_with_rank
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(5000).select((col("id") * 7919 % 5000).alias("value"))
    numbered_df = add_row_numbers(df, [desc("value")], "n", start=10)
    assert values(numbered_df, "n", "value") == [
        (10 + i, 4999 - i) for i in range(5000)
    ]


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "n").collect() == []


@pytest.mark.parametrize("hot_group_rows", [1, 50, 1_000_000])
def test_ranks_are_independent_of_hot_group_threshold(spark, hot_group_rows):
    rng = random.Random(1)
    rows = [(None, rng.randrange(30)) for _ in range(300)] + [("copies", 1)] * 300
    rows += [(f"k{rng.randrange(100)}", rng.randrange(5)) for _ in range(300)]
    group_sizes = Counter(key for key, _ in rows)
    running_counts = Counter()
    expected = []
    for key, value in sorted(rows, key=lambda row: -row[1]):
        running_counts[key] += 1
        expected.append((key, value, running_counts[key], group_sizes[key]))

    df = create_literal_df(spark, rows, "key string, value int").repartition(4)
    ranked_df = rank_in_groups(
        df, ["key"], [desc("value")], "rank", "size", hot_group_rows
    )
    assert_same_rows(ranked_df.collect(), expected)


def test_latest_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "untimed"),
        (None, 1, "x"),
        (None, 3, "y"),
    ]
    df = create_literal_df(spark, rows, "key string, time int, value string")
    assert values(latest(df, ["key"], ["time"]), "key", "time", "value") == [
        (None, 3, "y"),
        ("a", 2, None),
    ]
    latest_values_df = latest_values(df, ["key"], ["time"])
    assert values(latest_values_df, "key", "time", "value") == [
        (None, 1, "y"),
        ("a", None, None),
    ]


def test_hot_key_is_reduced_before_shuffle(spark, capsys):
    latest(spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("k", [3, 500])
def test_top_k_rows_are_ranked_in_order(spark, k):
    top_k_df = top_k_with_rank(spark.range(100).orderBy(desc("id")), k, "n")
    assert values(top_k_df, "n", "id") == [(i + 1, 99 - i) for i in range(min(k, 100))]
