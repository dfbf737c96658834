"""Tests that packing preserves all tokens, maximally fills each bin from the remaining pieces and uses few sequences."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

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
from tests.support import collect_by_key, collect_rows
from thumbtrace.llm.packing import (
    ID_TYPE,
    split_documents,
    assemble_sequences,
    pack_documents,
    assign_sequences,
    plan_bins,
)


def get_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["ids"], ID_TYPE).tolist()


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    bins_by_free_space = Counter()
    for length in sorted(lengths, reverse=True):
        free_space = min(
            (free_space for free_space in +bins_by_free_space if free_space >= length),
            default=capacity,
        )
        bins_by_free_space[free_space] -= free_space < capacity
        bins_by_free_space[free_space - length] += 1
    return bins_by_free_space.total()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_contains_longest_remaining_piece_and_is_maximally_filled(lengths):
    remaining = sorted(lengths)
    for pattern, repeats in plan_bins(Counter(lengths), capacity=20):
        for _ in range(repeats):
            sums = (
                remaining[-1] + sum(subset)
                for size in range(len(remaining))
                for subset in combinations(remaining[:-1], size)
            )
            assert max(pattern) == remaining[-1] and sum(pattern.elements()) == max(
                total for total in sums if total <= 20
            )
            for length in pattern.elements():
                remaining.remove(length)
    assert not remaining


def test_uses_fewer_bins_than_best_fit_decreasing_on_medium_pieces():
    rng = Random(1)
    lengths = [rng.randint(200, 500) for _ in range(3000)]
    n_bins = sum(repeats for _, repeats in plan_bins(Counter(lengths), 1024))
    assert sum(lengths) / 1024 <= n_bins < best_fit_decreasing(lengths, 1024)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file, encode):
    generator = TextGenerator(2)
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b", " a" * 63, " a" * 64, *["tie"] * 70]
    texts += [generator.text(generator.randrange(90)) for _ in range(150)]
    packed_df = pack_documents(
        documents(spark, texts, **conflicting_columns(len(texts), "length")),
        tokenizer_file,
        64,
        end_id=2,
    )
    pieces = collect_rows(packed_df)
    tokens_by_document = defaultdict(list)
    pieces_by_sequence = defaultdict(list)

    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        assert piece["start"] == len(tokens_by_document[piece["doc_id"]]) and piece[
            "length"
        ] == len(get_token_ids(piece))
        assert piece["length"] == 64 or piece["piece"] == 0
        tokens_by_document[piece["doc_id"]] += get_token_ids(piece)
    assert tokens_by_document == {
        doc_id: [*encode(text), 2] for doc_id, text in enumerate(texts)
    }

    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        pieces_by_sequence[piece["sequence_id"]].append(piece)
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    assert len(pieces_by_sequence) <= best_fit_decreasing(
        [piece["length"] for piece in pieces], 64
    )
    for sequence in collect_rows(assemble_sequences(packed_df)):
        parts = pieces_by_sequence.pop(sequence["sequence_id"])
        assert [*sequence["offsets"], len(get_token_ids(sequence))] == [
            0,
            *accumulate(part["length"] for part in parts),
        ]
        assert (
            get_token_ids(sequence)
            == [token for part in parts for token in get_token_ids(part)]
            and len(get_token_ids(sequence)) <= 64
        )
    assert not pieces_by_sequence


def test_assignment_is_independent_of_partitioning_and_preserves_columns(spark):
    columns = {
        "doc_id": list(range(60)),
        "piece": [0] * 60,
        "length": [3, 3, 4] * 20,
        **conflicting_columns(60, "rank", "offset"),
    }
    single_partition_df, multi_partition_df = (
        assign_sequences(table(spark, partitions, **columns), 10)
        for partitions in (1, 5)
    )
    assignments = collect_by_key(
        single_partition_df, "doc_id", "sequence_id", "offset", "rank"
    )
    assert assignments == collect_by_key(
        multi_partition_df, "doc_id", "sequence_id", "offset", "rank"
    )
    assert {(sequence_id, rank) for sequence_id, _, rank in assignments.values()} == {
        (i, "extra") for i in range(20)
    }


def test_split_documents_drops_null_ids_and_deduplicates_by_id(
    spark, tokenizer_file, encode
):
    docs_df = table(spark, doc_id=[7, 7, 7, None], text=["a", "b", "b", "c"])
    (piece,) = collect_rows(split_documents(docs_df, tokenizer_file, 8, end_id=2))
    assert (piece["doc_id"], get_token_ids(piece)) == (7, [*encode("b"), 2])


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(
    spark, tokenizer_file
):
    assert not pack_documents(
        documents(spark, []), tokenizer_file, 8, end_id=2
    ).collect()
    with pytest.raises(ValueError, match="length"):
        assign_sequences(table(spark, doc_id=[1], piece=[0], length=[9]), 8)
