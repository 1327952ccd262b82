import corpus_pipeline
from tarnhouse.llm import jobs
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
    words,
)


def write(spark, folder, table, rows) -> None:
    create_literal_df(spark, rows, table.schema).coalesce(1).write.parquet(
        table.path(str(folder))
    )


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    # Synthetic corpus: clean documents, spam, and one or two cases targeting each stage.
    clean_texts = {
        doc_id: "\n".join(
            generate_text(12, (doc_id, line_index)) for line_index in range(8)
        )
        for doc_id in range(60)
    }
    spam_texts = {
        doc_id: "!!! ".join(words(80, doc_id)).upper() for doc_id in range(60, 90)
    }
    benchmark_item = generate_text(25, "item")
    long_text = generate_text(30_000, "long")
    stage_cases = {
        100: None,
        101: "",
        102: clean_texts[0],
        103: long_text,
        104: f"{long_text} again",
        105: f"{generate_text(40, 105)} {benchmark_item}",
    }
    texts = [
        *(clean_texts | spam_texts | stage_cases).items(),
        (1, clean_texts[1]),
        (None, generate_text(70, "no id")),
    ]
    write(
        spark,
        tmp_path,
        jobs.LABELS,
        [(doc_id, int(doc_id in clean_texts), None) for doc_id in range(90)],
    )
    write(spark, tmp_path, jobs.BENCHMARK, [(0, benchmark_item)])
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    documents_df = add_conflicting_columns(
        create_literal_df(spark, rows, jobs.DOCUMENTS.schema)
    )

    remaining_ids = [doc_id for doc_id, _ in texts]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[*spam_texts, 100, 101], [102], [104, 1], [105]]
    ):
        output_df = materialise(stage(spark, documents_df, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        rows = output_df.collect()
        assert output_df.dtypes == documents_df.dtypes
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            remaining_ids, key=str
        )
        assert_conflicting_columns_preserved(rows)
        documents_df = output_df
    assert all(
        row.text == dict(texts)[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )

    encoded_rows = corpus_pipeline.STAGES[-1][1](
        spark, documents_df, str(tmp_path)
    ).collect()
    assert len(encoded_rows) == len(remaining_ids) and all(
        len(row.token_ids) == 4 * row.n_tokens > 0 for row in encoded_rows
    )


def test_retains_most_sample_documents_without_duplicates_or_contamination(
    spark, tiny_tables
):
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, tiny_tables).collect()
    }
    texts = [
        row.text
        for row in jobs.DOCUMENTS.read(spark, tiny_tables).collect()
        if row.doc_id in retained_ids
    ]
    benchmark_items = [
        row.text for row in jobs.BENCHMARK.read(spark, tiny_tables).collect()
    ]
    assert len(set(texts)) == len(texts) > 130
    assert not any(item in text for item in benchmark_items for text in texts)


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    for table in (jobs.DOCUMENTS, jobs.LABELS, jobs.BENCHMARK):
        write(spark, tmp_path, table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
