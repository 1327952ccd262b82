"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join (Lu et al., VLDB 2012).

Inner products do not satisfy the triangle inequality, so all bounds are computed on the unit sphere: data vectors are
divided by the maximum norm and given an extra component that brings them to unit length, and queries are normalised.
Nearest neighbours on that sphere have the highest inner product (Neyshabur and Srebro, 2015). Scores are computed from
the original integer vectors.

Queries and data are partitioned into cells by nearest pivot, and each cell is split into blocks. Per-cell statistics
give an upper bound on the k-th neighbour distance of any query in a block, and data blocks beyond that bound are
pruned. Pruning is effective on clustered data. Uniformly distributed, high-dimensional data degrades to comparing all
block pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    floor,
    forall,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tarnhouse.llm.keys import sample_by_hash, salt_keys
from tarnhouse.operators.ranking import top_k_per_key
from tarnhouse.sources.scratch import materialise
from tarnhouse.sources.shipping import ship_library

# The score matrix for one pair of blocks takes 32 MB.
BLOCK_ROWS = 2048
# Pivots and per-cell statistics are broadcast. Pivots are fitted by k-means on a fixed number of data rows per pivot.
MIN_PIVOTS, MAX_PIVOTS = 16, 2048
SAMPLED_ROWS_PER_PIVOT = 16
_K_MEANS_PASSES = 5
# Well above the floating-point error from summing a few distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Pivots:
    """Points that define the Voronoi cells on the sphere. The extra component of each point is at index 0."""

    points: np.ndarray
    longest: float

    def nearest(
        self, vectors: pa.Array, is_query: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and its distance to that cell's pivot."""
        distances = _pairwise_distances(
            _project_to_sphere(_to_matrix(vectors), None if is_query else self.longest),
            self.points,
        )
        return distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)


def quantise(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Return (`id`, `vector`) with each component x quantised to floor(scale * x) and clamped to the int64 range.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_rows = df.filter(col(id_column).isNotNull() & is_finite)
    quantised = transform(vector, lambda x: floor(x * scale))
    return valid_rows.select(col(id_column).alias("id"), quantised.alias("vector"))


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for each query row's top `k` data rows by inner product.

    Both inputs must have the schema returned by `quantise`, with integer ids. Data rows with the query's own id are
    excluded; if fewer than `k` remain, all are returned. Ties are broken by the smaller id. Neither input is
    deduplicated. Vectors of different lengths are zero-padded, and scores are clamped to the int64 range. `pivots` and
    `block_rows` affect performance only.
    """
    pairs = build_block_pairs(queries, data, k, pivots, block_rows)
    scored = pairs.mapInArrow(
        partial(_compute_block_top_k, k=k),
        "query_row long, query_id long, vec_id long, score long",
    )
    top_k = top_k_per_key(
        scored, ["query_row"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def build_block_pairs(
    queries: DataFrame, data: DataFrame, k: int, pivots: int | None, block_rows: int
) -> DataFrame:
    """Return (`queries`, `data`) with the rows of each block pair that the distance bounds cannot prune."""
    spark = data.sparkSession
    ship_library(spark)
    pivots = pivots or min(max(queries.count() // block_rows, MIN_PIVOTS), MAX_PIVOTS)
    pivots_broadcast = spark.sparkContext.broadcast(_fit_pivots(data, pivots))

    def split_into_blocks(df: DataFrame, is_query: bool) -> DataFrame:
        def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                for start in range(0, len(vectors), BLOCK_ROWS):
                    assignments = pivots_broadcast.value.nearest(
                        vectors[start : start + BLOCK_ROWS], is_query
                    )
                    yield pa.StructArray.from_arrays(assignments, ["cell", "distance"])

        assignment = arrow_udf(assign_cells, "cell int, distance double")("vector")
        assigned = df.select(
            col("id").cast("long"), "vector", assignment.alias("place")
        ).select("id", "vector", "place.*")
        return _build_blocks(
            materialise(assigned.withColumn("row", monotonically_increasing_id())),
            k,
            block_rows,
        )

    query_blocks = split_into_blocks(queries, True)
    data_blocks = split_into_blocks(data, False)
    cell_stats = data_blocks.groupBy("cell").agg(
        F.max("radius").alias("radius"), F.min("witness").alias("witness")
    )
    summaries = spark.sparkContext.broadcast(cell_stats.toArrow())

    def find_candidates(cell: pa.Array, radius: pa.Array) -> pa.Array:
        candidates = map(
            partial(_find_candidate_cells, pivots_broadcast.value, summaries.value),
            cell.to_pylist(),
            radius.to_pylist(),
        )
        return pa.array(
            list(candidates),
            pa.list_(pa.struct({"cell": pa.int32(), "least_radius": pa.float64()})),
        )

    candidates = arrow_udf(
        find_candidates, "array<struct<cell: int, least_radius: double>>"
    )("cell", "radius")
    candidate_cells = query_blocks.select(
        col("block").alias("query_block"), inline(candidates)
    )
    pairs = candidate_cells.join(
        data_blocks.select("block", "cell", "radius"), "cell"
    ).filter("radius >= least_radius")
    pairs = pairs.join(
        query_blocks.selectExpr("block AS query_block", "members AS queries"),
        "query_block",
    )
    # Partition by data block so that each one is shuffled once and joined with all its query blocks in a single task.
    pairs = pairs.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "block"
    )
    return pairs.join(
        data_blocks.selectExpr("block", "members AS data"), "block"
    ).select("queries", "data")


def _fit_pivots(data: DataFrame, num_pivots: int) -> Pivots:
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    max_norm = data.agg(sqrt(F.max(squared_norm))).first()[0] or 1.0
    sample = sample_by_hash(
        data.select("id", "vector"), "id", num_pivots * SAMPLED_ROWS_PER_PIVOT
    ).toArrow()
    points = np.unique(
        _project_to_sphere(_to_matrix(sample["vector"].combine_chunks()), max_norm),
        axis=0,
    )
    if not len(points):
        return Pivots(np.ones((1, 1)), max_norm)

    # Use farthest-first initialisation so that every cluster gets a pivot.
    initial_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(initial_indices) < min(num_pivots, len(points)):
        initial_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, 1 - points @ points[initial_indices[-1]]
        )
    centroids = points[initial_indices]
    for _ in range(_K_MEANS_PASSES):
        chunks = np.array_split(points, len(points) // BLOCK_ROWS + 1)
        cells = np.concatenate(
            [_pairwise_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return Pivots(centroids, max_norm)


def _build_blocks(assigned: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Split cells into blocks, with pivot distances that cover all rows (`radius`) and k + 1 unique ids (`witness`)."""
    members = collect_list(struct("row", "id", "vector"))
    duplicate_count = count("*") - size(collect_set("id"))
    knn_radius = get(
        sort_array(collect_list("distance")), (duplicate_count + k).cast("int")
    )
    blocks = salt_keys(assigned, "cell", "row", block_rows).groupBy("cell", "part")
    stats = F.max("distance").alias("radius"), coalesce(
        knn_radius, lit(float("inf"))
    ).alias("witness")
    return materialise(
        blocks.agg(members.alias("members"), *stats).withColumn(
            "block", struct("cell", "part")
        )
    )


def _find_candidate_cells(
    pivots: Pivots, summaries: pa.Table, query_cell: int, query_radius: float
) -> list[tuple[int, float]]:
    """Return the cells that may contain a query block's neighbours, each with such a row's minimum pivot distance."""
    cells, radii, knn_radii = (
        summaries[name].to_numpy() for name in ("cell", "radius", "witness")
    )
    pivot_distances = _pairwise_distances(
        pivots.points[[query_cell]], pivots.points[cells]
    )[0]
    kth_distance_bound = query_radius + (pivot_distances + knn_radii).min(
        initial=np.inf
    )
    search_radius = query_radius + kth_distance_bound + _DISTANCE_TOLERANCE
    # A row's distance to the query pivot has two lower bounds: one from its cell's radius, and one from the hyperplane
    # that bisects the two pivots.
    is_candidate = (
        np.maximum(pivot_distances - radii, pivot_distances / 2) <= search_radius
    )
    return list(
        zip(
            cells[is_candidate].tolist(),
            (pivot_distances[is_candidate] - search_radius).tolist(),
            strict=True,
        )
    )


def _compute_block_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_block, data_block in zip(
            batch["queries"], batch["data"], strict=True
        ):
            queries = query_block.values
            data = data_block.values
            data = data.take(np.argsort(data.field("id").to_numpy()))
            query_ids = queries.field("id").to_numpy()
            data_ids = data.field("id").to_numpy()
            scores = _inner_products(
                _to_matrix(queries.field("vector")), _to_matrix(data.field("vector"))
            )
            scores[query_ids[:, None] == data_ids] = _INT64_INFO.min
            for _ in range(min(k, len(data_ids))):
                top_idx = np.arange(len(query_ids)), scores.argmax(axis=1)
                columns = {
                    "query_row": queries.field("row"),
                    "query_id": query_ids,
                    "vec_id": data_ids[top_idx[1]],
                }
                yield pa.record_batch(columns | {"score": scores[top_idx]}).filter(
                    scores[top_idx] > _INT64_INFO.min
                )
                scores[top_idx] = _INT64_INFO.min


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Doubles are exact up to 2^53; pairs that could exceed this use Python integers."""
    dim = min(queries.shape[1], data.shape[1])
    queries, data = queries[:, :dim], data[:, :dim]
    scores = queries.astype(float) @ data.astype(float).T
    query_norms = np.linalg.norm(queries, axis=1)
    data_norms = np.linalg.norm(data, axis=1)
    if query_norms.max() * data_norms.max() < 2**52:
        return scores.astype(np.int64)
    is_large = np.outer(query_norms, data_norms) >= 2**52
    scores = np.where(is_large, 0, scores).astype(np.int64)
    for row in np.flatnonzero(is_large.any(axis=1)):
        exact_scores = data[is_large[row]].astype(object) @ queries[row].astype(object)
        scores[row, is_large[row]] = exact_scores.clip(
            -_INT64_INFO.max, _INT64_INFO.max
        )
    return scores


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _project_to_sphere(vectors: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Project data vectors, or queries if `max_norm` is None, onto the unit sphere.

    A zero query stays at the origin, equidistant from all data vectors.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if max_norm is None:
        return np.hstack([np.zeros_like(norms), vectors / np.maximum(norms, 1)])
    return np.hstack(
        [np.sqrt(np.maximum(1 - (norms / max_norm) ** 2, 0)), vectors / max_norm]
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    squared_distances = (
        (left**2).sum(axis=1)[:, None]
        + (right**2).sum(axis=1)
        - 2 * left[:, :dim] @ right[:, :dim].T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
