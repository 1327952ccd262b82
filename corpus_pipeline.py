"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the source directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from tarnhouse.llm import bpe, decontamination, jobs, line_dedup, resampling, simhash
from tarnhouse.sources.scratch import materialise


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling. Documents with null or empty text are dropped."""
    return resampling.select_documents(docs, jobs.wanted_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and recompute `n_chars`. Emptied documents are dropped; null texts are kept."""
    deduped_df = line_dedup.remove_repeated_chunks(
        docs, with_counts=False, drop_emptied=True
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Identical rows form one cluster, as do all texts with no words."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(docs, jobs.BENCHMARK.read(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and the SHA-256 of their decoded text. Null texts have no tokens."""
    tokenizer = bpe.BpeTokenizer.from_file(jobs.tokenizer_path(jobs.BPE_FILE))
    encoded_df = bpe.round_trip_documents(docs, tokenizer)
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared checkpoint directory."""
    docs = jobs.DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
