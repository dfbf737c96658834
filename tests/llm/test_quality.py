"""Tests that word vectors capture context and the quality classifier separates held-out synthetic noise from prose."""

from itertools import count
from pathlib import Path

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    conflicting_columns,
    documents,
    table,
)
from tests.support import collect_by_key
from thumbtrace.llm.arrays import rows_of
from thumbtrace.llm.quality import (
    Network,
    fit_temperature,
    score_quality,
    train_quality,
)
from thumbtrace.llm.random_indexing import (
    DIMENSIONS,
    WordVectors,
    learn_word_vectors,
    pool_vectors,
    pool_texts,
    text_key,
)
from thumbtrace.llm.training import sample_labelled_documents, sigmoid


def generate_text(generator: TextGenerator, kind: int) -> str:
    """Generate symbol-heavy text for kind 0, repeated words for kind 1 and synthetic prose otherwise."""
    words = generator.words(generator.randrange(40, 200), 500)
    if kind == 0:
        words = [word + generator.choice(["###", "$$$"]) for word in words]
    if kind == 1:
        words = [word for word in words[::8] for _ in range(8)]
    return " ".join(words)


def get_word_vectors(spark, words: list[str], vectors: WordVectors) -> np.ndarray:
    words_df = table(spark, text=sorted(set(words))).withColumn("key", text_key())
    pooled_by_word = collect_by_key(
        words_df.join(pool_texts(words_df, vectors, rows_of, "array<float>"), "key"),
        "text",
        "pooled",
    )
    return np.array([pooled_by_word[word][:DIMENSIONS] for word in words])


def test_words_with_same_contexts_have_same_vector(spark):
    generator = TextGenerator(8)
    contexts = [(generator.text(2), generator.text(2)) for _ in range(100)]
    texts = [
        f"{left} {word} {right}"
        for left, right in contexts[:50]
        for word in ("cat", "dog")
    ]
    texts += [f"{left} tax {right}" for left, right in contexts[50:]]
    words = ["cat", "dog", "tax", *" ".join(texts).split()]
    vectors = get_word_vectors(
        spark, words, learn_word_vectors(documents(spark, texts))
    )
    cat, dog, tax = vectors[:3]
    assert cat @ dog > 0.99 and abs(cat @ tax) < 0.5
    assert np.array_equal(
        vectors,
        get_word_vectors(
            spark, words, learn_word_vectors(table(spark, 1, text=texts[::-1]))
        ),
    )


def test_words_with_colliding_low_hash_bits_have_distinct_vectors(spark):
    low_bits = xxh3_64_intdigest(b"cat") % 2**16
    colliding_words = (
        word
        for word in map("w{}".format, count())
        if xxh3_64_intdigest(word.encode()) % 2**16 == low_bits
    )
    words = ["cat", next(colliding_words), "twin", next(colliding_words)]
    texts = ["the old cat sat down"] * 200 + [
        f"buy cheap {word} right now" for word in words[1:3]
    ]
    cat, rare, same_context, unseen = get_word_vectors(
        spark, words, learn_word_vectors(documents(spark, texts))
    )
    assert (
        rare @ same_context == pytest.approx(1)
        and abs(cat @ rare) < 0.5
        and not unseen.any()
    )


def test_pooling_does_not_truncate_long_text():
    vectors = np.random.default_rng(0).normal(size=(2, DIMENSIONS)).astype(np.float32)
    codes = np.array([0, 1] + [0] * 9000 + [1] * 9000)
    short_pooled, long_pooled = pool_vectors(
        codes, np.array([0, 2, len(codes)]), vectors
    )[:, : 2 * DIMENSIONS]
    assert long_pooled == pytest.approx(short_pooled, abs=0.01)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = Network.fit(features[:1000], labels[:1000])
    assert ((network.logits(features[1000:]) > 0) == labels[1000:]).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_held_out_and_edge_case_texts(spark):
    generator = TextGenerator(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(generator, doc_id % 8)
            for doc_id in range(len(EDGE_CASE_TEXTS), 800)
        ),
    ]
    labels = [int(doc_id % 8 > 1) for doc_id in range(800)]
    docs_df = documents(spark, texts, **conflicting_columns(800, "score", "features"))
    model = train_quality(
        docs_df,
        table(spark, doc_id=[*range(600), 9, None], label=[*labels[:600], None, 1]),
    )

    scores = collect_by_key(score_quality(docs_df, model), "doc_id", "score")

    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == labels[doc_id] for doc_id in range(600, 800)]
        )
        >= 0.97
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[0] == scores[1] == scores[2]
    )
    duplicates_df = table(spark, doc_id=[1, 1, None], text=[texts[700]] * 3)
    assert [row.score for row in score_quality(duplicates_df, model).collect()] == [
        scores[700]
    ] * 3


def test_scores_default_to_one_half_without_training_data(spark):
    model = train_quality(documents(spark, []), table(spark, doc_id=[], label=[]))
    assert collect_by_key(
        score_quality(documents(spark, ["any", None]), model), "doc_id", "score"
    ) == {0: 0.5, 1: 0.5}
    assert not score_quality(documents(spark, []), model).collect()


def test_training_retains_only_word_vector_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    labelled_df = spark.range(20).selectExpr(
        "id AS doc_id", "concat('some words and ', id) AS text", "id % 2 AS label"
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    model = train_quality(labelled_df.drop("label"), labelled_df.drop("text"))
    new_checkpoints = [
        path.name for path in set(checkpoint_dir.glob("*/*")) - existing_checkpoints
    ]
    assert new_checkpoints == [
        Path(model.word_vectors.table.inputFiles()[0]).parent.name
    ]


def test_training_sample_respects_size_limit(spark):
    labels_df = table(spark, doc_id=list(range(50)) * 2, label=[0] * 50 + [1] * 50)
    assert [
        row.label
        for row in sample_labelled_documents(
            documents(spark, ["a"] * 50), labels_df, 7
        ).collect()
    ] == [1] * 7
