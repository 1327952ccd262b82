import hashlib
import json
import random
import struct
from collections.abc import Sequence
from functools import cache
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnhouse.llm import bpe, jobs
from tarnhouse.llm.bpe_transducer import MergeTransducer
from tarnhouse.llm.pre_tokenizer import PreTokenizer
from tarnhouse.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u3000\u0301'",
    "  ",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "12",
    "the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


@cache
def both(name: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    return bpe.BpeTokenizer.from_file(jobs.tokenizer_path(name)), Tokenizer.from_file(
        jobs.tokenizer_path(name)
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def run_transducer(transducer: MergeTransducer, word: Sequence[int]) -> list[list[int]]:
    return [
        tokens.tolist()
        for _, tokens in transducer.run(np.array(word), np.array([0, len(word)]))
    ]


def assert_matches_reference_tokenizer(name: str, text: str) -> None:
    tokenizer, reference = both(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode([text, "", text]).to_pylist() == [
        pack_token_ids(ids),
        b"",
        pack_token_ids(ids),
    ]
    assert tokenizer.decode(pack_token_ids(ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None)
@given(pieces=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)))
def test_encode_and_decode_match_reference_on_arbitrary_text(name, pieces):
    assert_matches_reference_tokenizer(name, "".join(pieces))


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_normalisation_and_pre_tokenization_match_reference_for_every_character(name):
    reference = both(name)[1]
    pre_tokenizer = PreTokenizer(json.loads(reference.to_str()))
    characters = [
        char
        for char in map(chr, range(0x32400))
        if char.isprintable() or char.isspace()
    ]
    for batch in batched(characters, 16):
        text = "".join(f"q{char}!" for char in batch)
        normalised = (
            reference.normalizer.normalize_str(text) if reference.normalizer else text
        )
        pre_tokens = reference.pre_tokenizer.pre_tokenize_str(normalised)
        assert pre_tokenizer.split(text) == [
            normalised[start:end] for _, (start, end) in pre_tokens
        ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_words_longer_than_lookahead_match_reference(name):
    letters = "".join(random.Random(0).choices("etaoinsh", k=4000))
    assert_matches_reference_tokenizer(
        name,
        f"{letters} {'a' * 5001} {'-' * 3000} {'😀' * 700} {generate_text(500, 0).replace(' ', '')}",
    )


@pytest.mark.parametrize("seed", range(25))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    merges = []
    while len(merges) < 12:
        pair = (
            rng.randrange(3 + len(merges) // 2),
            rng.randrange(3 + len(merges) // 2),
        )
        if pair not in [merge[:2] for merge in merges]:
            merges.append((*pair, 3 + len(merges)))
    symbols = rng.choices(range(3), k=600)
    expected = bytes(symbols)
    for left, right, merged in merges:
        expected = expected.replace(bytes([left, right]), bytes([merged]))
    assert (
        bytes(sum(run_transducer(MergeTransducer(merges, stride=0), symbols), []))
        == expected
    )


def test_lookahead_equals_merge_chain_length():
    transducer = MergeTransducer(
        [(left, left + 1, 100 + left) for left in reversed(range(9))]
    )
    assert transducer.lookahead == 9
    assert run_transducer(transducer, range(10))[0][0] == 100
    assert run_transducer(transducer, range(9))[0][0] == 0


def test_transducer_emits_tokens_incrementally():
    transducer = MergeTransducer([(0, 0, 1), (1, 1, 2)])
    emitted = run_transducer(transducer, [0] * 10_000)
    assert sum(emitted, []) == [2] * 2500
    assert all(
        0 < 4 * len(tokens) <= transducer.buffer_size < 600 for tokens in emitted
    )


def test_rejects_merge_list_that_uses_token_before_defining_it():
    with pytest.raises(ValueError, match="ranks before"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])


def test_decoder_buffers_incomplete_utf8_sequences():
    tokenizer, reference = both(BYTES)
    decoder = tokenizer.decoder()
    assert [decoder.feed([token]) for token in reference.encode("😀").ids] == ["", "😀"]

    ids = [*random.Random(0).choices(range(256), k=2000), 99_999, 127]
    assert "".join(
        decoder.feed([token]) for token in ids
    ) + decoder.finish() == reference.decode(ids)


def test_round_trip_digests_match_reference_on_sample_data(spark, tiny_tables):
    reference = both(WORDS)[1]
    expected = []
    for row in jobs.DOCUMENTS.read(spark, tiny_tables).collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = jobs.bpe_round_trip(spark, tiny_tables)
    assert result_df.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    plan = get_executed_plan(result_df)
    assert plan.count("apply(") == 1 and "Exchange" not in plan


def test_edge_case_rows_round_trip_losslessly(spark):
    tokenizer = both(BYTES)[0]
    rows = [
        (1, None),
        (2, ""),
        (None, " a\x00é\n\n"),
        (None, " a\x00é\n\n"),
        (3, generate_text(150_000, 0)),
    ]
    encoded_df = bpe.encode_documents(
        add_conflicting_columns(create_documents_df(spark, rows)), tokenizer
    )
    decoded_rows = bpe.decode_documents(encoded_df, tokenizer).collect()
    assert sorted(row.decoded for row in decoded_rows) == sorted(
        text or "" for _, text in rows
    )
    assert all(
        row.decoded == (row.text or "") and 4 * row.n_tokens == len(row.token_ids)
        for row in decoded_rows
    )
    assert_conflicting_columns_preserved(decoded_rows)

    assert (
        bpe.decode_documents(
            create_literal_df(spark, [(None,)], "token_ids binary"), tokenizer
        )
        .first()
        .decoded
        == ""
    )
    assert (
        bpe.round_trip_documents(create_documents_df(spark, []), tokenizer).collect()
        == []
    )
