import random
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from tarnhouse.llm import jobs
from tarnhouse.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    read_sentencepiece,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    add_conflicting_columns,
)


def enumerate_segmentations(word: str, pieces: dict[str, float]) -> Iterator[list[str]]:
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [word[:end], *rest]
                for rest in enumerate_segmentations(word[end:], pieces)
            )


def test_counts_match_highest_scoring_segmentation():
    rng = random.Random(0)
    piece_strings = {
        *"abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)),
    }
    pieces = {piece: -rng.uniform(1, 9) for piece in sorted(piece_strings)}
    words = ["".join(rng.choices("abc", k=rng.randint(0, 11))) for _ in range(400)]
    best_segmentations = [
        max(
            enumerate_segmentations(word, pieces),
            key=lambda tokens: sum(map(pieces.get, tokens)),
        )
        for word in words
    ]
    assert UnigramVocabulary(pieces).count(pa.array(words)).tolist() == list(
        map(len, best_segmentations)
    )


def test_tie_break_prefers_longest_last_piece():
    assert UnigramVocabulary({"a": -1.0, "aa": -2.0}).count(
        pa.array(["aa", "aaa", "aaaa"])
    ).tolist() == [1, 2, 2]


def test_unknown_characters_use_byte_fallback_or_count_as_one_token():
    words = pa.array(["aéa", "😀", "x€"])
    assert UnigramVocabulary({"a": -1.0}).count(words).tolist() == [4, 4, 4]
    assert UnigramVocabulary({"a": -1.0}, byte_fallback=False).count(
        words
    ).tolist() == [3, 1, 2]


def test_counts_match_reference_unigram_tokenizer_on_sample(spark, tiny_tables):
    path = jobs.tokenizer_path("piece_bpe_32k.model")
    pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        *read_sentencepiece(path)[0].items(),
    ]
    reference_tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback=True))
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    texts = dict(
        jobs.DOCUMENTS.read(spark, tiny_tables).select("doc_id", "text").collect()
    )

    counts_df = jobs.document_token_counts(spark, tiny_tables)
    counts = {row.doc_id: row.n_tokens for row in counts_df.collect()}
    assert counts == {
        doc_id: len(reference_tokenizer.encode(f" {text}"))
        for doc_id, text in texts.items()
    }
    assert "Exchange" not in get_executed_plan(counts_df)

    bpe_token_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        list(texts.values())
    )
    assert 0.95 < sum(counts.values()) / sum(map(len, bpe_token_ids)) < 1.05


def test_count_tokens_handles_edge_case_rows(spark):
    vocabulary = UnigramVocabulary(
        {"▁": -3.0, "a": -2.0, "b": -2.0, "▁ab": -1.0, "ab": -1.5}
    )
    rows = [(1, None), (2, ""), (3, " "), (4, "ab  ab▁b\n"), (4, "ab  ab▁b\n")]
    rows += [(5, "ab " * 300_000), (None, "ab" * 3000)]
    df = add_conflicting_columns(create_documents_df(spark, rows))
    result_rows = (
        count_tokens(df, vocabulary, trie_bytes=10).orderBy("doc_id").collect()
    )
    assert [row.n_tokens for row in result_rows] == [3000, 0, 0, 2, 6, 6, 300_001]
    assert_conflicting_columns_preserved(result_rows)
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []
