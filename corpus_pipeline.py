"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `documents`, `labels` and
`benchmark` tables. All stages but the last preserve the input columns. Null and empty texts pass every filter and are
packed as a single end-of-document token. From the second stage on, rows with a null `doc_id` are dropped and duplicate
IDs resolve to the row with the maximum `text`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from thumbtrace.llm.decontamination import drop_contaminated
from thumbtrace.llm.frames import Checkpoints, nest_columns, unnest_columns
from thumbtrace.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from thumbtrace.llm.packing import pack_documents
from thumbtrace.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_table,
    tokenizer_path,
    training_labels,
)
from thumbtrace.llm.repeats import remove_duplicate_spans
from thumbtrace.llm.toxicity import drop_toxic, train_toxicity


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled data in `sf_dir` and drop documents with toxicity probability above 0.5."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents transitively at 80% five-word shingle similarity and keep the first in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, dropping any document this empties."""
    deduped_df = remove_duplicate_spans(
        nest_columns(docs, doc_id=col("doc_id"), text=col("text")), window=50
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(
            col("n_removed") > 0, length("text")
        ).otherwise(col("row.n_chars"))
    return unnest_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), **updated_columns
    )


def without_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk, with its position in a training sequence."""
    return pack_documents(docs, tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_copies),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared checkpoint directory."""
    checkpoints = Checkpoints(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoints.keep(stage(spark, docs, sf_dir))
    return docs
