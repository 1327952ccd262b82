"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import jobs
from tarnhouse.llm.pii import detection
from tarnhouse.llm.pii.examples import generate_examples
from tarnhouse.llm.pii.patterns import find_strict_spans
from tarnhouse.llm.pii.semi_crf import (
    Segment,
    SemiCrf,
    viterbi_decode,
    compute_marginals,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            luhn_sum = sum(
                digit if index % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for index, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, tiny_tables) -> SemiCrf:
    return detection.train_model(jobs.DOCUMENTS.read(spark, tiny_tables))


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+-( )1٣\n",
                "a@b.c",
                "1.2",
                "256",
                "0255",
                "4111111111111111",
                "4111 ",
                "+44",
            ]
        )
    )
)
def test_strict_spans_match_reference_regexes(pieces):
    assert find_strict_spans("".join(pieces)) == reference_pii_spans("".join(pieces))


def enumerate_labellings(
    segments: list[Segment], min_start: int = 0
) -> Iterator[list[Segment]]:
    yield []
    for segment in segments:
        if segment.start >= min_start:
            yield from (
                [segment, *rest]
                for rest in enumerate_labellings(segments, segment.stop)
            )


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    ranges = np.array(
        [
            (start, stop)
            for start in range(6)
            for stop in range(start + 1, min(start + 4, 7))
        ]
    )
    scores = rng.normal(size=(len(ranges), 2))
    transitions = rng.normal(size=(2, 2))
    segments = [
        Segment(*ranges[row, ::-1], kind, score)
        for (row, kind), score in np.ndenumerate(scores)
    ]

    def score_labelling(labelling: list[Segment]) -> float:
        transition_scores = [
            transitions[a.kind, b.kind]
            for a, b in pairwise(labelling)
            if a.stop == b.start
        ]
        return sum(segment.score for segment in labelling) + sum(transition_scores)

    labellings = list(enumerate_labellings(segments))
    assert viterbi_decode(segments, transitions) == max(labellings, key=score_labelling)

    weights = np.exp(list(map(score_labelling, labellings)))
    expected = [
        weights[[segment in labelling for labelling in labellings]].sum()
        / weights.sum()
        for segment in segments
    ]
    marginals, _ = compute_marginals(
        np.zeros(len(ranges), int), *ranges.T, scores, transitions
    )
    assert marginals.ravel() == pytest.approx(expected)


def test_exact_match_precision_and_recall_on_held_out_examples(model):
    examples = generate_examples([words(30, seed) for seed in range(50)], 1500, seed=1)
    predictions = model.find([example.line for example in examples])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples, strict=True)
    )
    assert true_positives / sum(map(len, predictions)) > 0.97
    assert true_positives / sum(len(example.spans) for example in examples) > 0.97


@pytest.mark.parametrize(
    ("line", "entities"),
    [
        (
            "Send it to jo [at] example [dot] org today.",
            [("email", "jo [at] example [dot] org")],
        ),
        (
            "You can reach sam dot lee at example dot com or not",
            [("email", "sam dot lee at example dot com")],
        ),
        (
            "Ring (415) 555-0132 or 020 7946 0018.",
            [("phone", "(415) 555-0132"), ("phone", "020 7946 0018")],
        ),
        (
            "so +1 (843) 555-0172 192.0.2.218 said",
            [("phone", "+1 (843) 555-0172"), ("ip", "192.0.2.218")],
        ),
        ("We asked Dr. Alex Quill about it", [("name", "Alex Quill")]),
        ("They moved to 12 Juniper Lane last year", [("address", "12 Juniper Lane")]),
        (
            "with SSN 987-65-4321, and 4111.1111.1111.1111",
            [("ssn", "987-65-4321"), ("card", "4111.1111.1111.1111")],
        ),
        ("Version 2.0 came out on 2024-03-15 at 10:30 and cost $19.99.", []),
        (
            "Parcel 4111111111111112 holds 1,250,000 beads, see 999.1.1.1 and page 12.",
            [],
        ),
    ],
)
def test_model_detects_pii_missed_by_regexes_and_ignores_hard_negatives(
    model, line, entities
):
    assert [
        (kind, line[start:end]) for kind, start, end in model.find([line])[0]
    ] == entities


def test_pii_report_matches_reference_on_sample_data(spark, small_tables):
    texts = dict(
        jobs.DOCUMENTS.read(spark, small_tables).select("doc_id", "text").collect()
    )
    report_df = jobs.personal_data_report(spark, small_tables)
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 5 + ["string"] * 2
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search(
            r"@|\d{16}|\+1 |(\d+\.){3}\d", texts[row.doc_id]
        )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(100_000, 0)} {'x' * 100_000} {'7' * 50_000} {' '.join(random.Random(0).choices('ab1', k=20_000))}"
    pii_text = "😀\nso a@example.org or (415) 555-0132"
    rows = [
        (1, None),
        (2, ""),
        (None, pii_text),
        (None, pii_text),
        (3, f"{long_text} a@b.c"),
    ]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    result_rows = detection.detect_pii(documents_df, model).orderBy("doc_id").collect()
    pii_spans = [("email", 5, 18, True), ("phone", 22, 36, False)]
    assert [row.spans for row in result_rows] == [
        pii_spans,
        pii_spans,
        [],
        [],
        [("email", len(long_text) + 1, len(long_text) + 6, True)],
    ]
    assert_conflicting_columns_preserved(result_rows)

    empty_df = create_documents_df(spark, [])
    assert (
        detection.detect_pii(
            empty_df, detection.train_model(empty_df, training_lines=50)
        ).collect()
        == []
    )
