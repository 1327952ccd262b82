import random

import pytest

from tarnhouse.llm import jobs
from tarnhouse.llm.decontamination import (
    SeedScheme,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tarnhouse.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def find_overlapping_word_positions(
    doc_words: list[str], item_words: list[str]
) -> set[int]:
    window_size, max_mismatches = (
        (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    )
    return {
        doc_start + offset
        for doc_start in range(len(doc_words) - window_size + 1)
        for item_start in range(len(item_words) - window_size + 1)
        if window_size >= 7
        and sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + window_size], item_words[item_start:]
            )
        )
        <= max_mismatches
        for offset in range(window_size)
    }


def test_seed_matching_agrees_with_brute_force(spark, like_a_cluster):
    rng = random.Random(0)
    items = [
        rng.choices("abcdefgh", k=length)
        for length in (5, 7, 9, 12, 13, 14, 20, 30, 30)
    ]
    texts = []
    for _ in range(200):
        passage = rng.choice(items)[rng.choice((0, 0, 1, 6)) :]
        passage = ["x" if rng.random() < 0.12 else word for word in passage]
        prefix, suffix = (rng.choices("abcdefgh", k=rng.randrange(4)) for _ in range(2))
        texts.append(prefix + passage + suffix)

    expected = {}
    for doc_id, text in enumerate(texts):
        if overlaps := {
            item_id: positions
            for item_id, item in enumerate(items)
            if (positions := find_overlapping_word_positions(text, item))
        }:
            expected[doc_id] = sorted(overlaps), sorted(set().union(*overlaps.values()))
    benchmark_df = create_literal_df(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    overlap_rows = find_overlaps(
        create_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df
    ).collect()
    assert {
        row.document.id: (row.item_ids, row.words) for row in overlap_rows
    } == expected
    assert 50 < len(expected) < 150


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SeedScheme(masks=("111111",))


def test_flags_sample_documents_containing_benchmark_items(spark, small_tables):
    items = jobs.BENCHMARK.read(spark, small_tables).collect()
    expected = {
        row.doc_id: sorted(item_id for item_id, item in items if item in row.text)
        for row in jobs.DOCUMENTS.read(spark, small_tables).collect()
    }
    report = jobs.contamination_report(spark, small_tables).collect()
    assert {row.doc_id: row.item_ids for row in report} == expected
    assert all(
        row.contaminated == bool(row.item_ids) == (row.overlap_words > 0)
        for row in report
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(20, "item")
    null_id_item = generate_text(15, "unnamed")
    clean_text = generate_text(50, "clean")
    reformatted_item = "“" + item.upper().replace(" ", "”,\n“")
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "天地玄黄宇宙洪荒日月盈昃辰宿"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, reformatted_item),
        (3, reformatted_item),
        (3, clean_text),
        (None, null_id_item),
        (None, clean_text),
    ]
    rows += [
        (4, f"{generate_text(200_000, 'long')} {item}"),
        (5, "曰：天地玄黄，宇宙大荒，日月盈昃，辰宿"),
    ]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = create_literal_df(spark, items, ITEM_SCHEMA)

    flagged_rows = (
        flag_contamination(documents_df, add_conflicting_columns(benchmark_df))
        .orderBy("doc_id")
        .collect()
    )
    assert len(flagged_rows) == len(rows)
    contaminated = [
        (row.doc_id, row.overlap_words, row.item_ids)
        for row in flagged_rows
        if row.contaminated
    ]
    assert contaminated == [
        (None, 15, []),
        (3, 20, [1]),
        (3, 20, [1]),
        (4, 20, [1]),
        (5, 14, [4]),
    ]

    clean_rows = (
        drop_contaminated(documents_df, benchmark_df).orderBy("doc_id").collect()
    )
    assert [row[:2] for row in clean_rows] == [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
    ]
    assert_conflicting_columns_preserved(clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, generate_text(30, 0))]),
            create_literal_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            create_documents_df(spark, []),
            create_literal_df(spark, [(1, generate_text(30, 0))], ITEM_SCHEMA),
        ).collect()
        == []
    )
