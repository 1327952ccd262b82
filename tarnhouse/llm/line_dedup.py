"""Corpus-wide deduplication of repeated passages using line-level content-defined chunking.

Chunk boundaries come from a rolling hash over the preceding line hashes. They depend only on nearby lines, so a passage
is chunked identically wherever it appears, except at its edges. Chunks are matched by hash across the corpus. The first
occurrence is kept, and later ones are removed only after a byte-for-byte comparison with it. Lines are never split, so
repeated text inside otherwise different lines is not removed.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from tarnhouse.llm.batches import apply_per_text, slice_by_bytes, sanitize_utf8
from tarnhouse.llm.keys import document_key, unpack_rows
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.sources.scratch import materialise, release

# Modulus (a Mersenne prime) and base of the polynomial rolling hash.
_MODULUS, _BASE = 2**61 - 1, 0x100000001B3


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that splits text on line boundaries.

    A chunk ends where the rolling hash of the last `window_lines` lines is a strict local minimum within `reach` lines
    on either side. Chunks therefore span more than `reach` lines, 2 * `reach` + 1 on average. Blank lines are ignored.

    These chunks miss passage edges and short passages. To cover those, the shortest range of more than `passage_words`
    words starting or ending at each line is also a chunk, so any repeated line range of that size is fully removed.
    """

    window_lines: int = 2
    reach: int = 1
    passage_words: int | None = 50
    hash_bits: int = 63

    def chunks(self, text: str) -> list[tuple[int, int, int]]:
        """Return (hash, start, stop) for each candidate line range. A single short line is never a candidate."""
        lines = text.encode().split(b"\n")
        nonblank = [index for index, line in enumerate(lines) if line.strip()]
        boundaries = self._cuts([xxh3_64_intdigest(lines[index]) for index in nonblank])
        ranges = {
            (start, stop) for start, stop in pairwise(boundaries) if stop - start > 1
        }
        if self.passage_words is not None:
            ranges.update(self._passages([lines[index] for index in nonblank]))
        spans = [
            (nonblank[start], nonblank[stop - 1] + 1) for start, stop in sorted(ranges)
        ]
        unused_bits = 64 - self.hash_bits
        return [
            (
                xxh3_64_intdigest(b"\n".join(lines[start:stop])) >> unused_bits,
                start,
                stop,
            )
            for start, stop in spans
        ]

    def _cuts(self, line_hashes: list[int]) -> list[int]:
        hashes = list(self._roll(line_hashes))

        def is_local_minimum(i: int) -> bool:
            return hashes[i] < min(
                hashes[i - self.reach : i] + hashes[i + 1 : i + 1 + self.reach]
            )

        interior = range(self.reach, len(hashes) - self.reach - 1)
        return [0, *(i + 1 for i in interior if is_local_minimum(i)), len(hashes)]

    def _roll(self, line_hashes: list[int]) -> Iterator[int]:
        rolling_hash = 0
        outgoing_weight = pow(_BASE, self.window_lines, _MODULUS)
        for incoming, outgoing in zip(
            line_hashes, [0] * self.window_lines + line_hashes
        ):
            rolling_hash = (
                rolling_hash * _BASE + incoming - outgoing * outgoing_weight
            ) % _MODULUS
            yield rolling_hash

    def _passages(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        word_offsets = [
            0,
            *accumulate(len(line.split(maxsplit=self.passage_words)) for line in lines),
        ]
        for boundary, offset in enumerate(word_offsets):
            if (stop := bisect_right(word_offsets, offset + self.passage_words)) <= len(
                lines
            ):
                yield boundary, stop
            if (
                start := bisect_left(word_offsets, offset - self.passage_words) - 1
            ) >= 0:
                yield start, boundary


def remove_repeated_chunks(
    documents: DataFrame,
    chunker: Chunker = Chunker(),
    with_counts: bool = True,
    drop_emptied: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate chunks from each row's text. `with_counts` adds `chunks_removed` and `lines_removed` columns.

    The first occurrence is chosen by smallest id (nulls first), then earliest line. Duplicates within a document are
    also removed, even if they overlap the first occurrence, as are blank lines following a removed chunk. Texts without
    duplicates, including nulls, are unchanged. A fully removed text becomes empty, or its row is dropped if
    `drop_emptied` is set. Duplicate rows count as one document and are not deduplicated against each other.
    """
    key = document_key(id_column, text_column).alias("document")
    chunk_array = apply_per_text(
        chunker.chunks, text_column, "array<struct<hash: long, start: int, stop: int>>"
    )
    chunks = materialise(documents.select(key, inline(chunk_array)))

    location = struct("document", "start", "stop")
    location_bounds = chunks.groupBy("hash").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    first_seen = materialise(
        location_bounds.filter("first <> last").select("hash", "first")
    )
    duplicates = materialise(
        _prune_redundant_chunks(
            skew_aware_join(chunks, first_seen, "hash", "inner").filter(
                location != col("first")
            )
        )
    )
    release(chunks)

    # Both joins below read the same columns, so Spark shuffles the documents once and reuses the exchange.
    text = when(col(text_column).isNotNull(), sanitize_utf8(text_column)).alias("text")
    rows = documents.select(
        key, text, struct("*").withField(text_column, lit("")).alias("row")
    )

    referenced = first_seen.join(duplicates.select("hash").distinct(), "hash")
    source_chunks = referenced.groupBy("first.document").agg(
        collect_list(struct("hash", "first.start", "first.stop"))
    )
    source_rows = rows.join(
        source_chunks.toDF("document", "chunks").hint("rebalance"), "document"
    )
    originals = source_rows.mapInArrow(
        _extract_chunk_texts, "hash long, original string"
    ).distinct()

    matches = skew_aware_join(duplicates, originals, "hash", "inner")
    candidates = matches.groupBy("document").agg(
        collect_set(struct("start", "stop", "original"))
    )
    joined = rows.join(
        candidates.toDF("document", "chunks").hint("rebalance"), "document", "left"
    )

    count_columns = ("chunks_removed", "lines_removed")
    schema = joined.select(
        "row", "text", *[lit(0).cast("long").alias(name) for name in count_columns]
    ).schema
    deduplicated = joined.mapInArrow(_remove_chunks_from_batches, schema)
    if drop_emptied:
        deduplicated = deduplicated.filter(
            (col("lines_removed") == 0) | col("text").rlike(r"\S")
        )
    return unpack_rows(
        deduplicated,
        **{text_column: col("text")},
        **{name: col(name) for name in count_columns if with_counts},
    )


def _prune_redundant_chunks(duplicates: DataFrame) -> DataFrame:
    """Reduce each document's duplicate chunks to a minimal cover of the same lines, with at most two per line."""

    def select_cover_indices(chunk_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_find_minimal_cover(chunks.as_py()) for chunks in chunk_lists],
            pa.list_(pa.int32()),
        )

    grouped = duplicates.groupBy("document").agg(
        collect_set(struct("hash", "start", "stop")).alias("chunks")
    )
    with_cover = grouped.withColumn(
        "places", arrow_udf(select_cover_indices, "array<int>")("chunks")
    )
    return with_cover.select(
        "document", inline(transform("places", lambda index: col("chunks")[index]))
    )


def _find_minimal_cover(chunks: list[dict]) -> list[int]:
    selected, stops = [], []
    for index, chunk in sorted(
        enumerate(chunks), key=lambda entry: (entry[1]["start"], -entry[1]["stop"])
    ):
        if stops and chunk["stop"] <= stops[-1]:
            continue
        if len(stops) > 1 and chunk["start"] <= stops[-2]:
            del selected[-1], stops[-1]
        selected.append(index)
        stops.append(chunk["stop"])
    return selected


def _extract_chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"hash": pa.int64(), "original": pa.string()})
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            hashes, originals = [], []
            for text, chunks in zip(
                batch["text"][rows].to_pylist(),
                batch["chunks"][rows].to_pylist(),
                strict=True,
            ):
                lines = text.split("\n")
                hashes += [chunk["hash"] for chunk in chunks]
                originals += [
                    "\n".join(lines[chunk["start"] : chunk["stop"]]) for chunk in chunks
                ]
            yield pa.record_batch([hashes, originals], schema)


def _remove_chunks_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            sub_batch = batch[rows]
            texts, chunk_counts, line_counts = zip(
                *map(
                    _remove_chunks_from_text,
                    sub_batch["text"].to_pylist(),
                    sub_batch["chunks"].to_pylist(),
                )
            )
            counts = {
                "chunks_removed": pa.array(chunk_counts, pa.int64()),
                "lines_removed": pa.array(line_counts, pa.int64()),
            }
            yield pa.record_batch(
                {
                    "row": sub_batch["row"],
                    "text": pa.array(texts, sub_batch["text"].type),
                }
                | counts
            )


def _remove_chunks_from_text(
    text: str | None, chunks: list[dict] | None
) -> tuple[str | None, int, int]:
    if not chunks:
        return text, 0, 0
    lines = text.split("\n")
    removed_lines, removed_chunk_count = set(), 0
    for chunk in chunks:
        start, stop = chunk["start"], chunk["stop"]
        if "\n".join(lines[start:stop]) == chunk["original"]:
            while stop < len(lines) and not lines[stop].encode().strip():
                stop += 1
            removed_lines.update(range(start, stop))
            removed_chunk_count += 1
    deduplicated_text = "\n".join(
        line for index, line in enumerate(lines) if index not in removed_lines
    )
    return deduplicated_text, removed_chunk_count, len(removed_lines)
