import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, when, xxhash64
from xxhash import xxh3_64_intdigest

from tarnhouse.llm.batches import apply_per_text, slice_by_bytes
from tarnhouse.llm.bloom import BloomFilter
from tarnhouse.llm.keys import salt_keys
from tarnhouse.llm.tokens import tokenize


def test_slice_by_bytes_covers_all_rows_and_bounds_batch_size():
    texts = pa.array(["a" * size for size in (3, 4, 0, 50, 1, 9, 9, 9)] + [None])
    batches = [texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 10)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(filter(None, batch[1:]))) <= 10 for batch in batches)


def test_tokens_do_not_cross_text_boundaries():
    texts = pa.array(["skipped", "ab", "cd, é!!", "", " x"])[1:]
    tokens = tokenize(texts, keep_punctuation=True)
    assert tokens.text_index.tolist() == [0, 1, 1, 1, 1, 3]
    assert tokens.hashes.tolist() == [
        xxh3_64_intdigest(token.encode()) for token in ("ab", "cd", ",", "é", "!!", "x")
    ]
    assert tokenize(texts, keep_punctuation=False).text_index.tolist() == [0, 1, 1, 3]
    assert not len(tokenize(pa.array(["", ""]), keep_punctuation=True).hashes)


def test_apply_per_text_passes_null_and_invalid_utf8_as_strings(spark):
    # The second value is deliberately invalid UTF-8.
    texts_df = spark.sql(
        "SELECT CAST(bytes AS string) AS text FROM VALUES (NULL), (X'61FF62') AS t(bytes)"
    )
    assert [
        row[0]
        for row in texts_df.select(apply_per_text(ascii, "text", "string")).collect()
    ] == ["''", "'a\\ufffdb'"]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    hashes_df = spark.range(2000).select(xxhash64("id").alias("hash"))
    members = hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    non_members = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    default_filter = BloomFilter.of(hashes_df, "hash")
    saturated_filter = BloomFilter.of(hashes_df, "hash", max_address_bits=2)
    assert (
        default_filter.may_hold(members).all()
        and saturated_filter.may_hold(members).all()
    )
    assert default_filter.may_hold(non_members).mean() < 3e-4
    assert len(saturated_filter.words) == 4


def test_salting_splits_skewed_key_evenly(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, -1).otherwise(col("id"))
    )
    group_sizes = [
        row["count"]
        for row in salt_keys(skewed_df, "key", "id", 200)
        .groupBy("key", "part")
        .count()
        .collect()
    ]
    assert sum(group_sizes) == 3000 and max(group_sizes) < 260
