"""Test that limiters match a sequential reference regardless of batching and keep their state bounded."""

from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from thumbtrace.operators.gates import (
    NEVER,
    ConversationUniquenessLimiter,
    SlidingWindowLimiter,
    judge_blocks,
)


def simulate_rate_limit(
    timestamps: list[int], limit: int, window: int
) -> list[int | None]:
    admissions, decisions = [], []
    for ts in timestamps:
        in_window = [
            admitted_at for admitted_at in admissions if admitted_at >= ts - window
        ]
        decisions.append(in_window[0] + window if len(in_window) >= limit else None)
        admissions += [ts] * (len(in_window) < limit)
    return decisions


@pytest.mark.parametrize("limit", [1, 2, 7])
@pytest.mark.parametrize("time_span", [5, 100, 1000])
def test_sliding_window_limiter_matches_sequential_reference(limit, time_span):
    rng = Random(limit * time_span)
    timestamps_by_key = {
        key: sorted(rng.choices(range(time_span), k=rng.choice([1, 40, 300])))
        for key in "abcdef"
    }
    blocks = pa.RecordBatch.from_pylist(
        [
            {"lane": key, "block": offset, "at": timestamps[offset : offset + 9]}
            for key, timestamps in timestamps_by_key.items()
            for offset in range(0, len(timestamps), 9)
        ]
    )
    batches = (blocks[offset : offset + 4] for offset in range(0, len(blocks), 4))
    result_batches = judge_blocks(partial(SlidingWindowLimiter, limit, 10), batches)
    decisions = [
        decision
        for batch in result_batches
        for decision in batch["closed_until"].flatten().to_pylist()
    ]
    assert decisions == [
        decision
        for timestamps in timestamps_by_key.values()
        for decision in simulate_rate_limit(timestamps, limit, 10)
    ]


def test_uniqueness_limiter_evicts_expired_state():
    limiter = ConversationUniquenessLimiter(window=5)
    timestamps = np.arange(1000)
    conversations = np.array([f"conversation-{ts}" for ts in timestamps], object)
    payloads = np.array([f"payload-{ts}" for ts in timestamps], object)
    assert (
        limiter.judge(timestamps, timestamps, conversations, payloads, timestamps + 20)
        == NEVER
    ).all()
    assert len(limiter.held_until) < 30
