"""Run each operator with production settings on a full `<data_dir>/<name>.parquet` table, giving a compact report."""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from thumbtrace.llm.capture_index import find_urls, write_index
from thumbtrace.llm.decontamination import measure_contamination
from thumbtrace.llm.frames import limit_arrow_batch_size, read_parquet_parallel
from thumbtrace.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from thumbtrace.llm.neighbours import nearest_neighbours
from thumbtrace.llm.packing import split_documents, assign_sequences
from thumbtrace.llm.quality import score_quality, train_quality
from thumbtrace.llm.repeats import remove_duplicate_spans
from thumbtrace.llm.token_counts import count_tokens
from thumbtrace.llm.toxicity import score_toxicity, train_toxicity
from thumbtrace.llm.url_filter import UrlRule, classify_urls
from thumbtrace.llm.warc import resolve_revisits, read_records, write_archives
from thumbtrace.sources.scratch import Scratch

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `pages`, `labels`, `embeddings` or `benchmark`, limiting the Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return read_parquet_parallel(spark, f"{data_dir}/{table_name}.parquet")


def tokenizer_path() -> str:
    """Return the production tokenizer's URI, in the local directory set by the TOKENIZER_DIR environment variable."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').absolute()}"


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col`, aliased to `label`, for the documents in the training split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and read back its records."""
    pages = read_table(spark, data_dir, "pages")
    scratch = Scratch(spark)
    archives_path = scratch.path("archives")
    index_path = scratch.path("index")
    write_index(
        write_archives(pages, archives_path, captured_at=datetime.now(timezone.utc)),
        index_path,
    )
    records = resolve_revisits(
        read_records(find_urls(pages, index_path), archives_path, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate the toxic passages, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(documents, model), 0.5, "passages")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = split_documents(
        documents, tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return assign_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a digest of the matching item ids."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, queries=vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% Jaccard similarity threshold."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule, if any."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(documents, training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(documents, model), 0.3)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the training sequence length."""
    with_counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path()
    )
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document, with a digest of the remaining words."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
