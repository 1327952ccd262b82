import pytest

from tarnhouse.llm import jobs
from tarnhouse.llm.line_dedup import Chunker, remove_repeated_chunks
from tests.comparing import values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)


def make_lines(count: int, seed: str) -> list[str]:
    return [generate_text(6, (seed, line_index)) for line_index in range(count)]


def reference_line_dedup(texts: dict[int, str]) -> dict[int, str]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for start, stop in sorted(chunk[1:] for chunk in Chunker().chunks(text)):
            removed_indices.update(
                range(start, stop) if tuple(lines[start:stop]) in seen else ()
            )
            seen.add(tuple(lines[start:stop]))
        for index, line in enumerate(lines):
            removed_indices.update(
                [index] if index - 1 in removed_indices and not line.strip() else ()
            )
        results[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return results


@pytest.mark.parametrize(("window_lines", "reach"), [(2, 1), (3, 2)])
def test_chunks_cover_text_and_are_shift_invariant(window_lines, reach):
    chunker = Chunker(window_lines, reach, passage_words=None)
    passage = make_lines(300, "passage")
    spans = [chunk[1:] for chunk in chunker.chunks("\n".join(passage))]
    assert [index for start, stop in spans for index in range(start, stop)] == list(
        range(300)
    )
    assert min(stop - start for start, stop in spans) > chunker.reach

    hashes = [chunk[0] for chunk in chunker.chunks("\n".join(passage))]
    for shift in range(1, 8):
        shifted_chunks = chunker.chunks(
            "\n".join(
                make_lines(shift, "before") + passage + make_lines(shift, "after")
            )
        )
        assert set(hashes[2:-2]) <= {chunk[0] for chunk in shifted_chunks}


def test_matches_sequential_reference_on_sample_data(
    spark, small_tables, like_a_cluster
):
    texts = dict(
        jobs.DOCUMENTS.read(spark, small_tables).select("doc_id", "text").collect()
    )
    result_df = jobs.deduplicated_lines(spark, small_tables)
    assert (
        {row.doc_id: row.text for row in result_df.collect()}
        == reference_line_dedup(texts)
        != texts
    )
    assert "ReusedExchange [document" in get_executed_plan(result_df)


def test_removes_duplicate_passages_but_keeps_first_occurrence_and_short_single_lines(
    spark,
):
    passage = make_lines(40, "shared")
    long_line = generate_text(51, "long")
    unique_lines = {
        doc_id: make_lines(doc_id + 2, f"own {doc_id}") for doc_id in range(12)
    }
    texts = {
        doc_id: "\n".join(
            [*lines[2:], *passage, lines[0], "Thanks!", lines[1], long_line]
        )
        for doc_id, lines in unique_lines.items()
    }
    deduplicated = {
        row.doc_id: row.text
        for row in remove_repeated_chunks(
            create_documents_df(spark, texts.items())
        ).collect()
    }
    assert deduplicated.pop(0) == texts[0]
    for doc_id, text in deduplicated.items():
        assert set(text.split("\n")) == {*unique_lines[doc_id], "Thanks!"}


def test_fully_removes_duplicate_passages_over_fifty_words_regardless_of_context(spark):
    texts, expected = {}, {}
    for case, word_counts in enumerate(
        [(1,) * 51, (4, 47), (30, 30, 10), (2, 200, 3), (17, 17, 17), (6,) * 25]
    ):
        passage = [
            generate_text(word_count, (case, line_index))
            for line_index, word_count in enumerate(word_counts)
        ]
        for copy_index in range(5):
            prefix = make_lines(copy_index, f"before {case} {copy_index}")
            suffix = make_lines(4 - copy_index, f"after {case} {copy_index}")
            texts[10 * case + copy_index] = "\n".join(prefix + passage + suffix)
            expected[10 * case + copy_index] = "\n".join(
                prefix + ([] if copy_index else passage) + suffix
            )
    assert (
        dict(
            values(
                remove_repeated_chunks(create_documents_df(spark, texts.items())),
                "doc_id",
                "text",
            )
        )
        == expected
    )


def test_compares_only_a_minimal_cover_of_overlapping_chunks(spark):
    text = "\n".join(f"word{index}" for index in range(510))
    result_df = remove_repeated_chunks(
        create_documents_df(spark, [(1, text), (2, text)])
    )
    assert values(result_df, "doc_id", "text", "chunks_removed") == [
        (1, text, 0),
        (2, "", 10),
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    texts = {doc_id: "\n".join(make_lines(20, f"own {doc_id}")) for doc_id in range(10)}
    result_df = remove_repeated_chunks(
        create_documents_df(spark, texts.items()), Chunker(hash_bits=2)
    )
    assert values(result_df, "doc_id", "text", "chunks_removed") == [
        (*row, 0) for row in texts.items()
    ]


def test_handles_edge_case_rows(spark):
    short_text = "one\n\ntwo\n"
    long_text = "\n".join(make_lines(20_000, "long"))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "\n\n"),
        (5, short_text),
        (5, short_text),
        (6, short_text),
        (6, short_text),
    ]
    rows += [(7, long_text), (None, long_text)]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    result_rows = remove_repeated_chunks(documents_df).orderBy("doc_id").collect()
    assert [row.text for row in result_rows] == [
        long_text,
        None,
        "",
        "\n\n",
        "\n\n",
        short_text,
        short_text,
        "",
        "",
        "",
    ]
    assert [row.lines_removed for row in result_rows] == [0] * 7 + [4, 4, 20_000]
    assert_conflicting_columns_preserved(result_rows)

    filtered_df = remove_repeated_chunks(
        documents_df, with_counts=False, drop_emptied=True
    )
    assert filtered_df.dtypes == documents_df.dtypes
    assert values(filtered_df, "doc_id") == [None, 1, 2, 3, 4, 5, 5]


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []
