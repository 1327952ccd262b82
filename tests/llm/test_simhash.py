import random
import re
import string

import pytest
from xxhash import xxh64

from tarnhouse.llm import jobs, simhash
from tarnhouse.operators.graphs import connected_components
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    component_ids = {}
    for start in sorted(fingerprints):
        stack = [] if start in component_ids else [start]
        while stack:
            current = fingerprints[stack.pop()]
            neighbours = [
                node
                for node, value in fingerprints.items()
                if ((current ^ value) % 2**64).bit_count() <= radius
            ]
            stack += [node for node in neighbours if node not in component_ids]
            component_ids |= dict.fromkeys(neighbours, start)
    return component_ids


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c d",
        "É é\x0bX\x1cy\xa0z\x85 q",
        "la la la la la di da",
        generate_text(999, 0),
    ],
)
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.text_fingerprint(text) % 2**64 == reference_simhash(text)


def test_near_duplicate_groups_match_brute_force_on_sample(spark, tiny_tables):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in jobs.DOCUMENTS.read(spark, tiny_tables).collect()
    }
    components = reference_connected_components(fingerprints, 2)
    groups_df = jobs.near_duplicate_groups(spark, tiny_tables)
    assert groups_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert sorted(groups_df.collect()) == sorted(
        (key, f"{value:016x}", components[key]) for key, value in fingerprints.items()
    )
    assert len(set(components.values())) < len(components)


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 3), (3, 40), (0, 1024)])
def test_tiling_preserves_connected_components(
    spark, like_a_cluster, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = {0, -1, 1, 3, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(value - 2**63)
    df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    roots = dict(
        connected_components(
            simhash.build_fingerprint_edges(df, radius, tile_size)
        ).collect()
    )
    assert {
        value: roots.get(value, value) for value in fingerprints
    } == reference_connected_components(dict(zip(fingerprints, fingerprints)), radius)


def test_dense_group_does_not_materialise_all_pairs(spark):
    single_bit_df = create_literal_df(
        spark, [(1 << bit,) for bit in range(63)], "fingerprint long"
    )
    assert simhash.build_fingerprint_edges(single_bit_df).count() == 62


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = generate_text(200_000, "long")
    rows = [
        (5, None),
        (3, ""),
        (7, "a b c"),
        (7, "a b c"),
        (8, "A  b\nc"),
        (None, "x y z"),
    ]
    rows += [(9, long_text), (2, f"{long_text} end")]
    df = add_conflicting_columns(create_documents_df(spark, rows))
    groups = values(simhash.find_near_duplicate_groups(df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (2, 2),
        (3, 3),
        (5, 3),
        (7, 7),
        (7, 7),
        (8, 7),
        (9, 2),
    ]

    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    rows = deduplicated_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [None, 2, 3, 7]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
    )
