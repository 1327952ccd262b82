"""Detect exact and approximate benchmark contamination in training documents using spaced seeds (Ma et al., 2002).

A *seed* is the hash of the words that a mask such as 111010011 selects from an n-gram. Training and benchmark seeds
are joined, and each candidate match is verified against its surrounding words. The masks are lossless: wherever the
allowed substitutions occur in a window, at least one mask placement avoids them all, so the result is identical to a
brute-force comparison of all windows.

Document seeds are prefiltered during the scan with a Bloom filter of the benchmark seeds. The filter's size is capped;
a benchmark that exceeds its capacity sends more false positives to the join but does not change the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tarnhouse.llm.batches import build_list_array, apply_per_slice
from tarnhouse.llm.bloom import BloomFilter
from tarnhouse.llm.keys import document_key, pack_rows_with_key, unpack_rows
from tarnhouse.llm.tokens import Tokens, combine_hashes, tokenize
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.sources.scratch import materialise

# Non-ASCII punctuation and whitespace become spaces. Han and kana, written without spaces, get one token per character.
_WORD_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"
_SEEDS_SCHEMA = (
    "array<struct<seed: long, position: int, n_words: int, context: array<long>>>"
)


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    An overlap is a sequence of `window` words that matches a benchmark item with at most `substitutions` mismatches.
    Items shorter than a window must match exactly and in full. Items with fewer than `min_item_words` words are ignored
    because they are too generic to indicate leakage. Matching ignores case and punctuation.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    min_item_words: int = 7

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )
        if self.min_item_words < min(map(len, self.masks)):
            raise ValueError("no mask fits into the shortest items")

    @property
    def lead(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def seeds(
        self, texts: pa.Array, bloom_filter: BloomFilter | None = None
    ) -> pa.ListArray:
        """Return each text's seeds with the word hashes of all enclosing windows, null-padded at text boundaries."""
        words = tokenize(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _WORD_BREAK_PATTERN, r" \1 "
            ),
            False,
        )
        seeds, starts = map(
            np.concatenate, zip(*self._hash_masks(words, bloom_filter), strict=True)
        )
        order = np.argsort(starts, kind="stable")
        seeds, starts = seeds[order], starts[order]

        text_indices = words.text_index[starts]
        text_offsets = np.searchsorted(words.text_index, np.arange(len(texts) + 1))
        text_starts = text_offsets[text_indices]
        text_ends = text_offsets[text_indices + 1]
        context_idx = starts[:, None] + np.arange(-self.lead, self.window)
        is_padding = (context_idx < text_starts[:, None]) | (
            context_idx >= text_ends[:, None]
        )
        context = pa.array(
            words.hashes.view(np.int64).take(context_idx.ravel(), mode="clip"),
            mask=is_padding.ravel(),
        )
        fields = {
            "seed": seeds.view(np.int64),
            "position": (starts - text_starts).astype(np.int32),
            "n_words": (text_ends - text_starts).astype(np.int32),
            "context": pa.FixedSizeListArray.from_arrays(
                context, context_idx.shape[1]
            ).cast(pa.list_(pa.int64())),
        }
        return build_list_array(
            text_indices, pa.record_batch(fields).to_struct_array(), len(texts)
        )

    def _hash_masks(
        self, words: Tokens, bloom_filter: BloomFilter | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for mask_index, mask in enumerate(self.masks):
            count = max(len(words.hashes) - len(mask) + 1, 0)
            seeds = combine_hashes(
                mask_index,
                *(words.hashes[offset:][:count] for offset in _get_mask_offsets(mask)),
            )
            is_candidate = words.text_index[:count] == words.text_index[len(mask) - 1 :]
            if bloom_filter is not None:
                is_candidate &= bloom_filter.may_hold(seeds)
            yield seeds[is_candidate], np.flatnonzero(is_candidate)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per contaminated `document`, with the matched `item_ids` and positions of the overlapping `words`.

    `benchmark` must have the columns `item_id` and `text`. Items with a null id are matched but omitted from
    `item_ids`. Null and empty texts never match.
    """
    item_seeds = benchmark.select(
        "item_id",
        inline(
            apply_per_slice(scheme.seeds, "text", _SEEDS_SCHEMA, slice_bytes=1 << 16)
        ),
    )
    item_seeds = item_seeds.filter(col("n_words") >= scheme.min_item_words)
    width = least("n_words", lit(scheme.window)).alias("width")
    item_seeds = item_seeds.select(
        "seed", col("context").alias("item_context"), width, "item_id"
    )
    item_seeds = materialise(item_seeds.distinct())

    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds, "seed")
    )
    candidates = apply_per_slice(
        lambda texts: scheme.seeds(texts, bloom_broadcast.value),
        text_column,
        _SEEDS_SCHEMA,
    )
    key = document_key(id_column, text_column).alias("document")
    hits = documents.select(key, inline(candidates)).join(item_seeds, "seed")

    windows = hits.select(
        "document",
        "item_id",
        "width",
        explode(_verify_window_starts(scheme)).alias("start"),
    )
    windows = windows.filter("start IS NOT NULL").groupBy("document")
    spans = collect_set(struct("start", "width"))
    words = flatten(
        transform(
            spans,
            lambda span: sequence(span["start"], span["start"] + span["width"] - 1),
        )
    )
    item_ids = sort_array(collect_set("item_id"))
    return windows.agg(
        item_ids.alias("item_ids"), sort_array(array_distinct(words)).alias("words")
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (`doc_id`, `contaminated`, `overlap_words`, `item_ids`) for every input row; see `find_overlaps`."""
    overlaps = find_overlaps(documents, benchmark, scheme, id_column, text_column)
    overlaps = overlaps.select(
        "document", "item_ids", size("words").alias("overlap_words")
    )
    keys = documents.select(document_key(id_column, text_column).alias("document"))
    return skew_aware_join(keys, overlaps, "document").select(
        col("document.id").alias("doc_id"),
        col("overlap_words").isNotNull().alias("contaminated"),
        coalesce("overlap_words", lit(0)).alias("overlap_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns; see `find_overlaps`."""
    contaminated = materialise(
        find_overlaps(documents, benchmark, scheme, id_column, text_column).select(
            "document"
        )
    )
    return unpack_rows(
        pack_rows_with_key(documents, id_column, text_column).join(
            contaminated, "document", "anti"
        )
    )


def _verify_window_starts(scheme: SeedScheme) -> Column:
    """Return the start position in the document of each window around a seed hit, or null if it is not an overlap."""
    # Positions outside either text are null, which makes the mismatch count null for any window that includes them.
    mismatches = [
        (col("context")[index] != col("item_context")[index]).cast("int")
        for index in range(scheme.lead + scheme.window)
    ]
    max_mismatches = when(
        col("width") == scheme.window, scheme.substitutions
    ).otherwise(0)

    def start_if_overlap(shift: int) -> Column:
        window_diffs = [
            when(col("width") > i, mismatches[shift + i]).otherwise(0)
            for i in range(scheme.window)
        ]
        return when(
            reduce(add, window_diffs) <= max_mismatches,
            col("position") - scheme.lead + shift,
        )

    return array(*map(start_if_overlap, range(scheme.lead + 1)))
