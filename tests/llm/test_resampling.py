import math

import pytest
from pyspark.sql.functions import avg, col, desc, log, max_by

from tarnhouse.llm import jobs
from tarnhouse.llm.resampling import (
    gumbel_noise,
    select_documents,
    compute_importance_weights,
)
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, is_wanted boolean"


def make_mixed_corpus() -> list[tuple[int, str]]:
    """Generate a synthetic corpus in which every third document is spam."""
    return [
        (n, generate_text(60, n) if n % 3 else "!!! ".join(words(60, n)).upper())
        for n in range(150)
    ]


def test_separates_held_out_documents_by_quality_and_toxicity(spark, medium_tables):
    training_labels_df = jobs.wanted_labels(spark, medium_tables).filter(
        "doc_id % 3 > 0"
    )
    weights_df = compute_importance_weights(
        jobs.DOCUMENTS.read(spark, medium_tables), training_labels_df
    )
    held_out_df = weights_df.join(
        jobs.LABELS.read(spark, medium_tables).filter("doc_id % 3 = 0"), "doc_id"
    )
    rate_rows = (
        held_out_df.groupBy("quality", "toxic")
        .agg(avg(col("selected").cast("int")))
        .collect()
    )
    selection_rates = {(quality, toxic): rate for quality, toxic, rate in rate_rows}
    assert selection_rates[1, 0] > 0.99
    assert selection_rates[0, 0] < 0.02
    assert selection_rates[1, 1] < 0.35


def test_gumbel_max_samples_in_proportion_to_weight(spark):
    candidates_df = spark.range(60_000).selectExpr(
        "id", "id DIV 3 AS draw", "id % 3 + 1 AS weight"
    )
    sampled_df = candidates_df.groupBy("draw").agg(
        max_by("weight", log("weight") + gumbel_noise(0, "id")).alias("weight")
    )
    counts = [
        count
        for _, count in values(sampled_df.groupBy("weight").count(), "weight", "count")
    ]
    assert [count / 20_000 for count in counts] == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.015
    )


def test_selects_top_k_sampling_keys_regardless_of_partitioning(spark, like_a_cluster):
    documents_df = create_documents_df(spark, make_mixed_corpus())
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 3 > 0) for doc_id in range(100)], LABEL_SCHEMA
    )
    rows = (
        compute_importance_weights(documents_df, labels_df, k=30, seed=1)
        .orderBy(desc("sampling_key"))
        .collect()
    )
    assert [row.selected for row in rows] == [True] * 30 + [False] * 120
    assert all(row.doc_id % 3 and math.isfinite(row.log_weight) for row in rows[:100])
    selected_df = select_documents(documents_df.repartition(5), labels_df, k=30, seed=1)
    assert values(selected_df, "doc_id") == sorted(row.doc_id for row in rows[:30])


def test_keyword_stuffing_in_one_document_does_not_penalise_others(spark):
    # A synthetic keyword-stuffed document, and a clean document that uses the same word.
    stuffed_text = " ".join(["bargain"] * 100)
    clean_text = " bargain ".join(generate_text(2, seed) for seed in range(20))
    documents_df = create_documents_df(
        spark,
        [
            *make_mixed_corpus(),
            (200, stuffed_text),
            (201, clean_text),
            (202, clean_text.replace("bargain", "offer")),
        ],
    )
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 3 > 0) for doc_id in range(60)], LABEL_SCHEMA
    )
    log_weights = dict(
        values(
            compute_importance_weights(documents_df, labels_df), "doc_id", "log_weight"
        )
    )
    assert log_weights[201] == log_weights[202] > 0


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, " \n"),
        *[(203, generate_text(60, "a"))] * 2,
        (None, generate_text(20_000, "b")),
    ]
    labels = [(doc_id, doc_id % 3 > 0) for doc_id in range(100)] * 2 + [
        (None, True),
        (1, None),
        (3, True),
        (200, True),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, make_mixed_corpus() + edge_case_rows)
    )
    selected_df = select_documents(
        documents_df,
        add_conflicting_columns(create_literal_df(spark, labels, LABEL_SCHEMA)),
    )
    assert (
        selected_df.dtypes == documents_df.dtypes
        and "Exchange" not in get_executed_plan(selected_df)
    )
    assert values(selected_df, "doc_id") == [
        None,
        *(doc_id for doc_id in range(150) if doc_id % 3),
        203,
        203,
    ]
    assert_conflicting_columns_preserved(selected_df.collect())


def test_empty_labels_select_all_and_empty_corpus_selects_none(spark):
    empty_labels_df = create_literal_df(spark, [], LABEL_SCHEMA)
    assert (
        select_documents(
            create_documents_df(spark, make_mixed_corpus()), empty_labels_df
        ).count()
        == 150
    )
    assert (
        compute_importance_weights(
            create_documents_df(spark, []), empty_labels_df, k=5
        ).collect()
        == []
    )
