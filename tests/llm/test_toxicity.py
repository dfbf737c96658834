"""Tests that the maximal segment scan matches brute force and the model detects synthetic insults in unseen texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    conflicting_columns,
    documents,
    table,
)
from tests.support import collect_by_key
from thumbtrace.llm.toxicity import (
    GumbelParams,
    drop_toxic,
    maximal_segments,
    score_toxicity,
    train_toxicity,
)

# These insults are made up for the test.
INSULTS = ["grobnik", "grobsel", "zürnlap", "snarfle"]


def best_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring positive segment by brute force, then recurse on both sides of it."""
    spans = (
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(start, end)
        for b in range(a, end)
    )
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *best_segments(scores, start, a),
            (a, b, total),
            *best_segments(scores, b + 1, end),
        ]
        if total > 0
        else []
    )


def generate_text(generator: TextGenerator, toxic: bool) -> str:
    words = generator.words(generator.randrange(20, 300), 800) + generator.choices(
        INSULTS, k=4 * toxic
    )
    generator.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with many near-duplicates of one toxic text, whose benign words must not be learned as toxic."""
    generator = TextGenerator(5)
    labels = [int(doc_id % 5 == 0) for doc_id in range(400)]
    toxic_text = (
        f"{generate_text(generator, True)} {generator.text(200)} bystander onlooker"
    )
    texts = (
        [generate_text(generator, label) for label in labels]
        + [generator.edited(toxic_text, 1) for _ in range(100)]
        + EDGE_CASE_TEXTS
    )
    labels += [1] * 100 + [0] * len(EDGE_CASE_TEXTS)
    labels_df = table(
        spark,
        doc_id=[*range(len(texts)), 0, 1, None, 9999],
        label=[*labels, 1, None, 1, 1],
    )
    return train_toxicity(documents(spark, texts), labels_df)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == best_segments(
        scores, 0, len(scores)
    )


def test_p_values_are_calibrated_on_clean_text():
    rng = np.random.default_rng(0)
    word_scores = np.where(
        rng.random((2000, 500)) < 0.002, rng.exponential(3, (2000, 500)), -0.5
    )
    segment_scores = [
        [score for *_, score in maximal_segments(doc_scores)]
        for doc_scores in word_scores
    ]
    gumbel_params = GumbelParams.fit(
        np.concatenate(segment_scores[:1000]), word_scores[:1000].size
    )
    max_scores = np.array([max(scores, default=0) for scores in segment_scores[1000:]])
    assert (
        np.exp(-gumbel_params.surprise(max_scores, 500)) <= 0.1
    ).mean() == pytest.approx(0.1, abs=0.03)


def test_classifies_unseen_texts(spark, model):
    generator = TextGenerator(6)
    texts = [generate_text(generator, toxic=doc_id < 50) for doc_id in range(250)] + [
        "bystander onlooker " * 3
    ]
    scores = collect_by_key(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(50)
    )


def test_returns_character_offsets_of_toxic_passages_in_long_text(spark, model):
    generator = TextGenerator(7)
    passages = ["Grobnik, é ZÜRNLAP snarfle", "snarfle w1 grobunseen"]
    text = f"中 {generator.text(9000, 800)} ({passages[0]}) {generator.text(9000, 800)} {passages[1]}."
    row = (
        score_toxicity(table(spark, 1, doc_id=[0, 1], text=["é", text]), model)
        .filter("doc_id = 1")
        .first()
    )
    assert (
        row.score > 0.5
        and [text[span.start : span.end] for span in row.passages] == passages
    )


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, "snarfle grobnik zürnlap"]
    docs_df = table(
        spark,
        doc_id=[None, *[1] * len(EDGE_CASE_TEXTS)],
        text=texts,
        **conflicting_columns(len(texts), "score"),
    )
    scores = sorted(row.score for row in score_toxicity(docs_df, model).collect())
    assert 0 <= scores[0] == scores[-2] < 0.5 < scores[-1] <= 1
    assert [row.score for row in drop_toxic(docs_df, model).collect()] == [
        "extra"
    ] * len(EDGE_CASE_TEXTS)
    assert not score_toxicity(documents(spark, []), model).collect()


@pytest.mark.parametrize("marks", [[], [0, 0]], ids=["no_labels", "only_clean"])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, marks):
    docs_df = documents(spark, ["snarfle grobnik", None])
    baseline_model = train_toxicity(
        docs_df, table(spark, doc_id=list(range(len(marks))), label=marks)
    )
    assert drop_toxic(docs_df, baseline_model).count() == 2
