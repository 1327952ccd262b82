"""Select documents that resemble a target distribution by importance resampling (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).

Two generative models over hashed n-grams are fitted in one pass: a raw model on all documents, and a target model on
the positively labelled ones. A document's importance weight is its likelihood ratio under the two. Taking the top k log
weights after adding Gumbel noise samples k documents without replacement, in proportion to their weights.

The features are token unigrams (words and punctuation runs) and token shape bigrams, which distinguish layout from
content in any language. Word frequencies are bursty, so each document contributes only the square root of its counts:
one page that repeats a harmless word a thousand times cannot make that word look underrepresented in the target.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tarnhouse.llm.batches import apply_per_slice, slice_by_bytes, sanitize_utf8
from tarnhouse.llm.keys import sample_by_hash
from tarnhouse.llm.tokens import combine_hashes, tokenize
from tarnhouse.operators.numbering import add_row_numbers
from tarnhouse.sources.scratch import materialise
from tarnhouse.sources.shipping import ship_library

NUM_BUCKETS = 1 << 20
# Maximum number of labelled ids, sampled by hash. They are broadcast; the raw model still uses all documents.
MAX_LABELS = 200_000
# One in this many labelled ids is held out of the target model to calibrate the weights.
CALIBRATION_MODULUS = 4
# Cost of a false negative relative to a false positive during calibration.
FALSE_REJECTION_COST = 5
# Smoothing pseudo-count added to each document's length, so that a single word cannot get a short document rejected.
PRIOR_NGRAMS = 20

_STRIPE_BUCKETS = 1 << 14
_STRIPE_SCHEMA = "stripe int, share int, counts binary"
_TASKS_PER_PARTIAL_SUM = 1000
# Byte-to-shape lookup: digits, uppercase letters and all other letters each share a symbol; the rest are unchanged.
_BYTE_SHAPES = np.arange(256)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")
# A token preceded by this many identical tokens gets a dedicated shape. Repeats in normal prose are shorter.
_STUTTER_COPIES, _STUTTER_SHAPE = 4, 0


def compute_importance_weights(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (`doc_id`, `log_weight`, `sampling_key`, `selected`) for every row, selecting the top `k` sampling keys.

    `labels` has the columns `doc_id` and `is_wanted`. Null labels are ignored, and an id is positive only if all its
    labels are true. `k` defaults to the number of documents with a weight of at least 1, which estimates the number of
    positives; with no labels, that is all documents. A text without words or punctuation has a null weight and is never
    selected. The noise is a hash of the seed and the document, so duplicate rows tie, and rows tied with the k-th are
    also selected.
    """
    return _resample(documents, labels, k, seed, max_labels, id_column, text_column)[0]


def select_documents(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows that `compute_importance_weights` selects, recomputing weights to avoid a shuffle."""
    return documents.filter(
        _resample(documents, labels, k, seed, max_labels, id_column, text_column)[1]
    )


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram in `texts`."""
    tokens = tokenize(texts, keep_punctuation=True)
    is_bigram = tokens.text_index[1:] == tokens.text_index[:-1]
    shapes = _BYTE_SHAPES[tokens.first_bytes] << 8 | _BYTE_SHAPES[tokens.last_bytes]
    repeats = np.cumsum(
        np.r_[False, is_bigram & (tokens.hashes[1:] == tokens.hashes[:-1])]
    )
    shapes[_STUTTER_COPIES:][
        repeats[_STUTTER_COPIES:] - repeats[:-_STUTTER_COPIES] == _STUTTER_COPIES
    ] = _STUTTER_SHAPE
    hashes = np.concatenate(
        [tokens.hashes, combine_hashes(shapes[:-1], shapes[1:])[is_bigram]]
    )
    text_index = np.concatenate([tokens.text_index, tokens.text_index[1:][is_bigram]])
    return text_index, hashes.view(np.int64) & NUM_BUCKETS - 1


def gumbel_noise(seed: int, *columns: str) -> Column:
    """Return standard Gumbel noise hashed from the seed and column values, so task retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def _resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None,
    seed: int,
    max_labels: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, Column]:
    """Return the weights DataFrame and a predicate that filters `documents` to the selected rows."""
    doc_id = col(id_column).alias("doc_id")
    sampled_labels = _sample_labels(labels, max_labels)
    target_ids = sampled_labels.filter("is_wanted AND NOT calibrates").select("doc_id")
    counts = _count_ngrams(
        documents.select(doc_id, sanitize_utf8(text_column).alias("text")), target_ids
    )
    log_ratios = documents.sparkSession.sparkContext.broadcast(
        _compute_log_ratios(*counts)
    )

    score = _score_ngrams(log_ratios, text_column)
    noise = gumbel_noise(seed, id_column, text_column)
    scored = materialise(
        documents.select(doc_id, score.alias("evidence"), noise.alias("noise"))
    )
    threshold = _calibrate_threshold(
        scored,
        sampled_labels.filter("calibrates"),
        lowest=float(log_ratios.value.min()),
    )

    weighted = scored.withColumn("log_weight", _log_weight(col("evidence"), threshold))
    weighted = weighted.select(
        "doc_id", "log_weight", (col("log_weight") + col("noise")).alias("sampling_key")
    )
    num_eligible, default_k = weighted.agg(
        count("log_weight"), count_if(col("log_weight") >= 0)
    ).first()
    cutoff = _get_kth_largest(
        weighted, "sampling_key", default_k if k is None else min(k, num_eligible)
    )
    is_selected = coalesce(col("sampling_key") >= cutoff, lit(False))
    return (
        weighted.withColumn("selected", is_selected),
        _log_weight(score, threshold) + noise >= cutoff,
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND is_wanted IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_and("is_wanted").alias("is_wanted")
    )
    sample = sample_by_hash(doc_labels, "doc_id", max_labels)
    return materialise(
        sample.withColumn(
            "calibrates", pmod(F.hash("doc_id"), lit(CALIBRATION_MODULUS)) == 0
        )
    )


def _count_ngrams(texts: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Return the square-root-damped n-gram counts per bucket, for all texts and for the target texts.

    Each task counts its own partition and splits the counts into stripes (contiguous bucket ranges). The stripes are
    summed by two-stage aggregation: first within each group of tasks (`share`), then across groups.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_BUCKETS), np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                text_index, buckets = hash_ngrams(batch["text"][row_slice])
                keys, frequencies = np.unique(
                    text_index * NUM_BUCKETS + buckets, return_counts=True
                )
                (text_index, buckets), damped = np.divmod(keys, NUM_BUCKETS), np.sqrt(
                    frequencies
                ).astype(np.int64)
                np.add.at(counts[0], buckets, damped)
                np.add.at(
                    counts[1],
                    buckets,
                    damped
                    * np.asarray(batch["is_target"][row_slice].is_valid())[text_index],
                )
        stripes = [
            stripe.tobytes()
            for stripe in np.hsplit(counts, NUM_BUCKETS // _STRIPE_BUCKETS)
        ]
        stripe_ids = np.arange(len(stripes), dtype=np.int32)
        task_group = np.full_like(
            stripe_ids, TaskContext.get().partitionId() // _TASKS_PER_PARTIAL_SUM
        )
        yield pa.record_batch(
            {"stripe": stripe_ids, "share": task_group, "counts": stripes}
        )

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(part.as_buffer(), np.int64)
            for batch in batches
            for part in batch["counts"]
        )
        stripe = pa.array(key[:1])
        task_group = pa.nulls(1, pa.int32())
        yield pa.record_batch(
            {"stripe": stripe, "share": task_group, "counts": [total.tobytes()]}
        )

    ship_library(texts.sparkSession)
    flagged = texts.join(
        broadcast(target_ids.withColumn("is_target", lit(True))), "doc_id", "left"
    )
    stripes = flagged.drop("doc_id").mapInArrow(count_partition, _STRIPE_SCHEMA)
    for group_keys in (["stripe", "share"], ["stripe"]):
        stripes = stripes.groupBy(*group_keys).applyInArrow(sum_counts, _STRIPE_SCHEMA)
    totals = np.zeros((2, NUM_BUCKETS // _STRIPE_BUCKETS, _STRIPE_BUCKETS), np.int64)
    for stripe, _, counts in stripes.collect():
        totals[:, stripe] = np.frombuffer(counts, np.int64).reshape(2, -1)
    return totals.reshape(2, NUM_BUCKETS)


def _compute_log_ratios(
    raw_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return log(target probability / raw probability) per bucket, up to a constant determined by calibration.

    The target is a small sample of the corpus, so its model backs off to the raw model unless a bucket has clearly less
    than half its expected count. This keeps sampling noise and the sample's language mix from affecting the weights.
    """
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    is_underrepresented = 2 * (target_counts + 2) < expected
    return np.where(
        is_underrepresented, np.log((target_counts + 1) / (expected + 1)), 0
    ).astype(np.float32)


def _score_ngrams(log_ratios: Broadcast, text_column: str) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        text_index, buckets = hash_ngrams(texts)
        log_ratio = np.bincount(
            text_index, log_ratios.value[buckets], len(texts)
        ).astype(float)
        return pa.StructArray.from_arrays(
            [log_ratio, np.bincount(text_index, None, len(texts))],
            ["log_ratio", "n_grams"],
        )

    return apply_per_slice(score_texts, text_column, "log_ratio double, n_grams long")


def _log_weight(score: Column, threshold: float) -> Column:
    return when(
        score["n_grams"] > 0,
        score["log_ratio"] - threshold * (score["n_grams"] + PRIOR_NGRAMS),
    )


def _calibrate_threshold(
    scored: DataFrame, held_out: DataFrame, lowest: float
) -> float:
    """Return the per-n-gram log ratio that minimises misclassification cost, or `lowest` if rejecting none is best."""
    mean = col("evidence.log_ratio") / (col("evidence.n_grams") + PRIOR_NGRAMS)
    labelled = (
        scored.join(broadcast(held_out), "doc_id")
        .groupBy("doc_id", "is_wanted")
        .agg(F.min(mean).alias("mean"))
    )
    cost = F.sum(when(col("is_wanted"), FALSE_REJECTION_COST).otherwise(-1))
    cost_by_mean = (
        labelled.groupBy("mean").agg(cost.alias("cost")).toArrow().sort_by("mean")
    )
    means = cost_by_mean["mean"].to_numpy()
    costs = np.cumsum(cost_by_mean["cost"].to_numpy()[:-1])
    if costs.min(initial=0) == 0:
        return lowest
    return float(means[costs.argmin() :][:2].mean())


def _get_kth_largest(df: DataFrame, column: str, k: int) -> float:
    if k <= 0:
        return float("inf")
    ranked = add_row_numbers(df.select(column).dropna(), [desc(column)], "place")
    return ranked.filter(col("place") == k).first()[column]
