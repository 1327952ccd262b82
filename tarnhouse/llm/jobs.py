"""Job entry points that run each operator on its table in a source directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, sha2, size

from tarnhouse.llm import (
    bpe,
    decontamination,
    knn_join,
    line_dedup,
    resampling,
    simhash,
    token_counts,
    url_filter,
)
from tarnhouse.llm.html_extraction import extract_main_text
from tarnhouse.llm.pii import detection
from tarnhouse.llm.pii.patterns import STRICT_KINDS
from tarnhouse.sources.raw import RawTable

DOCUMENTS = RawTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = RawTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = RawTable("embeddings", "vec_id bigint, embedding array<double>")
LABELS = RawTable("labels", "doc_id bigint, quality bigint, toxic bigint")
BENCHMARK = RawTable("benchmark", "item_id bigint, text string")

# Vocabulary files, relative to the directory set by the TOKENIZER_DIR environment variable.
BPE_FILE = "word_bpe_49k.json"
UNIGRAM_FILE = "piece_bpe_32k.model"

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

NEIGHBOURS = 5
QUERY_ID_STEP = 50


def tokenizer_path(name: str) -> str:
    """Return the default path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def wanted_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return (`doc_id`, `is_wanted`), where the label is true for high-quality documents not flagged as toxic."""
    is_wanted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return LABELS.read(spark, source_dir).select("doc_id", is_wanted.alias("is_wanted"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(DOCUMENTS.read(spark, source_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    return extract_main_text(PAGES.read(spark, source_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def document_token_counts(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's unigram token count, language and source, for planning the training data mix."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        model_path or tokenizer_path(UNIGRAM_FILE)
    )
    with_counts = token_counts.count_tokens(
        DOCUMENTS.read(spark, source_dir), vocabulary
    )
    return with_counts.select("doc_id", "lang", "source", "n_tokens")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report PII per document: strict match counts by kind, a digest of the strict matches, and all detected spans."""
    documents = DOCUMENTS.read(spark, source_dir)
    detections = detection.detect_pii(documents, detection.train_model(documents))
    strict_spans = F.filter("spans", lambda span: span["is_strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        sha2(detection.format_spans(strict_spans), 256).alias("base_sha256"),
        detection.format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, either by a matching rule or as an alias of a blocked URL."""
    pages = PAGES.read(spark, source_dir)
    rules = url_filter.build_rule_table(spark, URL_RULES)
    alias_edges = url_filter.extract_alias_edges(pages)
    return url_filter.classify_urls(
        pages.select("page_id", "url"), rules, alias_edges
    ).drop("url")


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and matched benchmark item ids."""
    return decontamination.flag_contamination(
        DOCUMENTS.read(spark, source_dir), BENCHMARK.read(spark, source_dir)
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer.from_file(tokenizer_file or tokenizer_path(BPE_FILE))
    return bpe.round_trip_documents(
        DOCUMENTS.read(spark, source_dir), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and count the chunks and lines removed per document."""
    return line_dedup.remove_repeated_chunks(
        DOCUMENTS.read(spark, source_dir).select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by quantised inner product, of each vector whose id is a multiple of 50."""
    vectors = knn_join.quantise(
        EMBEDDINGS.read(spark, source_dir), "vec_id", "embedding"
    )
    return knn_join.top_k_join(
        vectors.filter(col("id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


def quality_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's importance weight for high-quality, non-toxic text, and whether resampling selects it."""
    return resampling.compute_importance_weights(
        DOCUMENTS.read(spark, source_dir), wanted_labels(spark, source_dir)
    )
