"""Train the entity recognition model on a corpus and detect PII in its documents."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    greatest,
    length,
    lit,
    pmod,
    substring,
    transform,
    xxhash64,
)

from tarnhouse.llm.batches import apply_per_slice, sanitize_utf8
from tarnhouse.llm.keys import sample_by_hash
from tarnhouse.llm.pii.examples import generate_examples
from tarnhouse.llm.pii.patterns import Span, sort_spans, find_strict_spans
from tarnhouse.llm.pii.segments import ANCHOR_PATTERN
from tarnhouse.llm.pii.semi_crf import SemiCrf

# Number of synthetic training lines, and number of documents sampled to supply their context words.
TRAINING_LINES = 6000
CONTEXT_DOCUMENTS = 1000
_CONTEXT_CHARACTERS = 300
_SLICE_BYTES = 1 << 18

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, is_strict: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_strict": pa.bool_(),
    }
)


def train_model(
    documents: DataFrame,
    training_lines: int = TRAINING_LINES,
    context_documents: int = CONTEXT_DOCUMENTS,
    text_column: str = "text",
) -> SemiCrf:
    """Train a model on synthetic entities embedded in corpus text. Deterministic for any corpus, even an empty one."""
    digest = xxhash64(text_column)
    text = sanitize_utf8(text_column)
    offset = pmod(digest, greatest(length(text) - _CONTEXT_CHARACTERS, lit(1))).cast(
        "int"
    )
    passages = documents.select(
        digest.alias("digest"), substring(text, offset + 1, _CONTEXT_CHARACTERS)
    )
    sampled_rows = sample_by_hash(passages, "digest", context_documents).collect()
    context_words = [
        passage.split()[1:-1]
        for _, passage in sampled_rows
        if not re.search(ANCHOR_PATTERN, passage)
    ]
    return SemiCrf.fit(generate_examples(context_words, training_lines))


def detect_pii(
    documents: DataFrame, model: SemiCrf, text_column: str = "text"
) -> DataFrame:
    """Add a `spans` column (`kind`, `start`, `end`, `is_strict`), sorted by start and then kind, without a shuffle.

    Includes all strict pattern matches, plus model predictions that do not overlap them. Offsets are zero-based code
    point positions with an exclusive end. Null and empty texts have no spans.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    spans = apply_per_slice(
        lambda texts: _find_spans(texts, broadcast_model.value),
        text_column,
        _SPANS_SCHEMA,
        _SLICE_BYTES,
    )
    return documents.withColumn("spans", spans)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _find_spans(texts: pa.Array, model: SemiCrf) -> pa.Array:
    """Find the PII spans in each text.

    Entities never cross lines and only occur in lines that contain an anchor, so other lines are not tokenized.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64) + 1
    offsets = np.cumsum(lengths) - lengths
    offsets -= offsets[lines_by_text.offsets.to_numpy()[text_indices]]

    anchored = np.flatnonzero(pc.match_substring_regex(lines, ANCHOR_PATTERN))
    lines = lines.take(anchored).to_pylist()
    spans_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
    for line, entities, text_index, offset in zip(
        lines, model.find(lines), text_indices[anchored], offsets[anchored].tolist()
    ):
        strict_spans = find_strict_spans(line)
        model_spans = set(_drop_overlapping_spans(strict_spans, entities, len(line)))
        for span in sort_spans([*strict_spans, *model_spans]):
            spans_by_text[text_index].append(
                (
                    span.kind,
                    offset + span.start,
                    offset + span.end,
                    span not in model_spans,
                )
            )
    return pa.array(spans_by_text, pa.list_(_SPAN_ARROW_TYPE))


def _drop_overlapping_spans(
    existing_spans: list[Span], candidate_spans: list[Span], line_length: int
) -> list[Span]:
    is_covered = np.zeros(line_length, bool)
    for span in existing_spans:
        is_covered[span.start : span.end] = True
    return [
        span for span in candidate_spans if not is_covered[span.start : span.end].any()
    ]
