import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tarnhouse.llm import expected_sql, jobs
from tarnhouse.llm.knn_join import build_block_pairs, quantise, top_k_join
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import assert_matches_sql, values
from tests.llm.corpus import add_conflicting_columns

VECTOR_SCHEMA = "id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector)), data_id)
            for data_id, vector in data
            if data_id != query_id
        ]
        ranked = sorted(
            (-max(min(product, 2**63 - 1), 1 - 2**63), data_id)
            for product, data_id in dot_products
        )
        neighbours += [
            (query_id, rank, data_id, -negated_score)
            for rank, (negated_score, data_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours)


def assert_matches_brute_force(
    spark, queries: list[tuple], data: list[tuple], k: int, **join_options
) -> None:
    input_dfs = [
        add_conflicting_columns(create_literal_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, data)
    ]
    assert sorted(
        top_k_join(*input_dfs, k, **join_options).collect()
    ) == brute_force_top_k(queries, data, k)


def make_clustered_vectors(spread: float) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return list(
        enumerate(
            (centroids[rng.integers(12, size=900)] + rng.normal(0, spread, (900, 8)))
            .astype(int)
            .tolist()
        )
    )


def test_matches_brute_force_sql_on_sample_data(spark, small_tables):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, small_tables),
        expected_sql.NEAREST_EMBEDDINGS,
        small_tables,
    )


@pytest.mark.parametrize("spread", [5, 60])
def test_pruning_preserves_exact_neighbours(spark, like_a_cluster, spread):
    data = make_clustered_vectors(spread)
    assert_matches_brute_force(spark, data[::7], data, 5, pivots=24, block_rows=25)


def test_prunes_most_candidate_pairs_on_clustered_data(spark):
    data_df = create_literal_df(spark, make_clustered_vectors(5), VECTOR_SCHEMA)
    block_pairs_df = build_block_pairs(
        data_df.filter("id % 9 = 0"), data_df, 5, pivots=16, block_rows=100
    )
    assert (
        block_pairs_df.agg(F.sum(size("queries") * size("data"))).first()[0]
        < 0.15 * 100 * 900
    )


def test_handles_ties_duplicates_and_edge_case_vectors(spark):
    data = [(vector_id, [3, 4]) for vector_id in range(10, 150)] + [(7, [9, 9])] * 8
    data += [(0, [0, 0]), (1, []), (2, [1, 1, 50]), (3, [-5])]
    data += [(4, [2**62, 1]), (5, [2**53 + 1, -3]), (6, [-(2**63), 0])]
    assert_matches_brute_force(spark, [*data[-9:], data[0]], data, 3, block_rows=20)


def test_handles_fewer_than_k_rows_and_empty_inputs(spark):
    data = [(1, [1, 0]), (2, [-1, 2])]
    assert_matches_brute_force(spark, data, data, 5)
    assert_matches_brute_force(spark, data, [], 5)
    assert_matches_brute_force(spark, [], [], 5)


def test_quantise_drops_invalid_vectors_and_null_ids(spark):
    vectors = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [float("-inf"), 0.0],
        [1e30],
        [],
    ]
    vectors_df = create_literal_df(
        spark, [*enumerate(vectors), (None, [1.0])], "vec_id long, vector array<float>"
    )
    assert values(quantise(vectors_df, "vec_id", "vector"), "id", "vector") == [
        (0, [128, -1]),
        (5, [2**63 - 1]),
        (6, []),
    ]
