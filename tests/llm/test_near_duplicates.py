"""Tests for sketch similarity estimates and near-duplicate grouping against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    conflicting_columns,
    documents,
    fold,
    split_on_whitespace,
    table,
)
from tests.support import collect_by_key
from thumbtrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from thumbtrace.llm.similarity_sketch import ShingleSets


def brute_force_groups(
    texts: list[str | None], similarity: SimilarityConfig
) -> dict[int, tuple[int, int, bool]]:
    def build_shingles(words: list[str]) -> set[tuple[str, ...]]:
        width = min(len(words), similarity.shingle_words)
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
            if width
        }

    shingles, groups = [
        build_shingles(split_on_whitespace(fold(text))) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and groups[a] != groups[b]:
            if 100 * len(shingles[a] & shingles[b]) >= similarity.percent * len(
                shingles[a] | shingles[b]
            ):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if group == high else group for group in groups]
    return {
        doc_id: (len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    }


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketches_estimate_jaccard_similarity_with_bounded_variance(size):
    pairs = [[f"p{pair}w{word}" for word in range(size)] for pair in range(300)]
    texts = [
        " ".join(part)
        for words in pairs
        for part in (words[: size * 4 // 5], words[size // 5 :])
    ]
    sketches = ShingleSets.of(pa.array(texts), shingle_words=1).sketches(128)
    estimates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.var() < 1.25 * 0.6 * 0.4 / 128


def test_single_shingle_fills_every_bin():
    sketch_a, sketch_b = ShingleSets.of(
        pa.array(["one", "other"]), shingle_words=5
    ).sketches(180)
    assert (
        not (sketch_a == sketch_b).any()
        and max(sketch_a.max(), sketch_b.max()) < np.iinfo(np.uint64).max
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 85, block_documents=6)],
    ids=["whole_stars", "many_blocks"],
)
def test_groups_match_brute_force(spark, similarity):
    generator = TextGenerator(4)
    base_text = generator.text(130)
    boilerplate = generator.text(100)
    numbered_words = [f"n{i}" for i in range(22)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *(" ".join(numbered_words[:size]) for size in (22, 19, 15)),
    ]
    texts += [
        generator.edited(base_text, generator.choice([1, 2, 2, 3, 4]))
        for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generator.text(generator.choice([8, 12, 30, 60]))}"
        for _ in range(60)
    ]
    texts += [generator.text(150)] * 40
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 3))
    generator.shuffle(texts)

    groups_df = group_near_duplicates(documents(spark, texts), similarity)

    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts, similarity)


def test_deduplication_keeps_first_document_per_group_and_preserves_columns(spark):
    texts = ["a b", "a b", "A\nB", "", "", None, "no id"]
    docs_df = table(
        spark,
        doc_id=[-1, -1, 2, 3, 4, 5, None],
        text=texts,
        **conflicting_columns(7, "kept", "node"),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_key(deduplicated_df, "doc_id", "kept") == dict.fromkeys(
        [-1, 3, 4, 5], "extra"
    )


def test_empty_input_returns_no_groups(spark):
    assert not group_near_duplicates(documents(spark, [])).collect()
