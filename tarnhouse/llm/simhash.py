"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison of fingerprints.

Flipping one bit changes a population count by one. So when fingerprints are split into segments, the per-segment counts
of two fingerprints within the Hamming radius have an L1 distance of at most that radius. Distinct fingerprints with the
same counts form a *cell*, each cell is split into *tiles*, and only tiles of cells within the radius are joined. Larger
corpora use more segments to keep cells small, so the work per fingerprint is polylogarithmic rather than linear in the
corpus size. The resulting connectivity does not depend on the segmentation.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from tarnhouse.llm.batches import apply_per_text
from tarnhouse.llm.keys import document_key, pack_rows_with_key, salt_keys, unpack_rows
from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.operators.graphs import connected_components, find_component_roots
from tarnhouse.operators.ranking import first_per_key
from tarnhouse.sources.scratch import materialise
from tarnhouse.sources.shipping import ship_library

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
# Comparing two tiles uses 9 bytes per fingerprint pair, about 10 MB in total.
TILE_SIZE = 1024


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of `text` as a signed 64-bit integer: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` forms a single
    shingle; a text with no words returns 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2).tobytes(), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for every row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most `radius`, and `component_id` is the smallest id in
    the connected component. Null and empty texts have fingerprint 0 and are matched like any other. Rows with a null id
    are also matched, but `component_id` is null only if every id in the component is null.
    """
    fingerprint = _fingerprint(text_column, shingle_words)
    fingerprints = materialise(
        documents.select(col(id_column).alias("doc_id"), fingerprint)
    )
    return _with_component_id(fingerprints, "doc_id", radius).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per connected component: the one with the smallest id, nulls first.

    Ties on the id are broken by a content hash, so the result does not depend on input order or partitioning.
    """
    key = document_key(id_column, text_column).alias("document")
    fingerprints = materialise(
        documents.select(key, _fingerprint(text_column, shingle_words))
    )
    key_counts = (
        _with_component_id(fingerprints, "document", radius)
        .groupBy("document", "component_id")
        .count()
    )
    # Join only the keys that have rows to drop. If there are few, the texts do not need to be shuffled.
    duplicate_keys = key_counts.selectExpr(
        "document", "document = component_id AS keeps_one", "count"
    )
    duplicate_keys = materialise(
        duplicate_keys.filter("NOT keeps_one OR count > 1").drop("count")
    )

    packed = pack_rows_with_key(documents, id_column, text_column)
    deduplicated = packed.join(duplicate_keys, "document", "anti")
    if not (tied_keys := duplicate_keys.filter("keeps_one")).isEmpty():
        tied_rows = packed.join(tied_keys, "document", "semi")
        deduplicated = deduplicated.union(
            first_per_key(
                tied_rows, ["document"], [xxhash64(col("row").cast("string"))]
            )
        )
    return unpack_rows(deduplicated)


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connectivity as all distinct `fingerprint` pairs within `radius`.

    Each tile pair emits at most one edge per fingerprint, so a dense cluster is never expanded into all its pairs.
    """
    spark = fingerprints.sparkSession
    num_segments = _choose_segment_count(fingerprints.count(), tile_size)
    cells = fingerprints.select(
        "fingerprint", _population_counts(num_segments).alias("cell")
    )
    grouped = salt_keys(cells, "cell", "fingerprint", tile_size).groupBy(
        "cell", "part", "parts"
    )
    tiles = materialise(grouped.agg(collect_list("fingerprint").alias("fingerprints")))

    keyed_tiles = tiles.select(struct("cell", "part"), "fingerprints")
    pairs = _build_tile_pairs(tiles, num_segments, radius).join(
        keyed_tiles.toDF("left_tile", "left"), "left_tile"
    )
    # Tile pairs are small but CPU-intensive, so fix the partition count rather than let AQE coalesce by size.
    pairs = pairs.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "right_tile"
    )
    pairs = pairs.join(keyed_tiles.toDF("right_tile", "right"), "right_tile").select(
        "left", "right"
    )
    ship_library(spark)
    return pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "source long, target long"
    )


def _fingerprint(text_column: str, shingle_words: int) -> Column:
    return apply_per_text(
        partial(text_fingerprint, shingle_words=shingle_words), text_column, "long"
    ).alias("fingerprint")


def _with_component_id(
    fingerprints: DataFrame, id_column: str, radius: int
) -> DataFrame:
    """Add `component_id`, the minimum of `id_column` over each connected component of fingerprints."""
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(id_column).alias("smallest"))
    )
    roots = connected_components(build_fingerprint_edges(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("smallest").alias("component_id")
    )
    components = skew_aware_join(with_roots, component_ids, "root", "inner").select(
        "fingerprint", "component_id"
    )
    return skew_aware_join(fingerprints, components, "fingerprint", "inner")


def _choose_segment_count(num_fingerprints: int, tile_size: int) -> int:
    """Return the fewest segments for which a random fingerprint's expected cell size is at most `tile_size`."""

    def collision_probability(num_segments: int) -> float:
        return math.prod(
            math.comb(2 * (high - low), high - low) / 4 ** (high - low)
            for low, high in _cuts(num_segments)
        )

    return next(
        (
            count
            for count in range(1, FINGERPRINT_BITS)
            if num_fingerprints * collision_probability(count) <= tile_size
        ),
        FINGERPRINT_BITS,
    )


def _cuts(num_segments: int) -> list[tuple[int, int]]:
    return list(
        pairwise(
            FINGERPRINT_BITS * index // num_segments
            for index in range(num_segments + 1)
        )
    )


def _population_counts(num_segments: int) -> Column:
    def extract_bits(low: int, high: int) -> Column:
        return shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )

    return array(
        *[bit_count(extract_bits(low, high)) for low, high in _cuts(num_segments)]
    )


def _enumerate_neighbour_offsets(
    num_segments: int, radius: int
) -> list[tuple[int, ...]]:
    """Return all vectors of per-segment count offsets with an L1 norm of at most `radius`."""
    if not num_segments:
        return [()]
    return [
        (delta, *rest)
        for delta in range(-radius, radius + 1)
        for rest in _enumerate_neighbour_offsets(num_segments - 1, radius - abs(delta))
    ]


def _build_tile_pairs(tiles: DataFrame, num_segments: int, radius: int) -> DataFrame:
    """Return each unordered pair of tiles whose population counts are within `radius`, including self-pairs."""
    forward_offsets = [
        list(offset)
        for offset in _enumerate_neighbour_offsets(num_segments, radius)
        if offset >= (0,) * num_segments
    ]
    offsets = explode(from_json(lit(str(forward_offsets)), "array<array<int>>")).alias(
        "step"
    )
    with_offsets = tiles.select(struct("cell", "part").alias("left_tile"), offsets)
    neighbours = with_offsets.select(
        "left_tile",
        zip_with("left_tile.cell", "step", lambda a, b: a + b).alias("cell"),
    )
    non_empty_neighbours = neighbours.join(
        tiles.select("cell", "parts").distinct(), "cell"
    )
    pairs = non_empty_neighbours.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return pairs.select("left_tile", struct("cell", "part").alias("right_tile")).filter(
        "left_tile <= right_tile"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["left"], batch["right"], strict=True):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            matches = np.flatnonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            edges = np.column_stack(
                [left[matches // len(right)], right[matches % len(right)]]
            )
            nodes, node_indices = np.unique(edges, return_inverse=True)
            roots = nodes[find_component_roots(node_indices.reshape(-1, 2), len(nodes))]
            if (is_non_root := nodes != roots).any():
                yield pa.record_batch(
                    {"source": nodes[is_non_root], "target": roots[is_non_root]}
                )
