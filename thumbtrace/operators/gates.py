"""Stateful limiters whose decisions depend on earlier decisions. This module runs on the executors.

A rejected request consumes no quota and blocks no other request, so admission cannot be computed with a window
function: requests must be processed in order. Each limiter keeps a small amount of state and uses binary search to
jump from one admission to the next, skipping the rejected requests in between. Times are in microseconds.
"""

import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

NEVER, FOREVER = -(2**62), 2**62

# Sentinel that replaces the hash of any payload already in the feedback table.
STORED_PAYLOAD = ""


class AdmissionLimiter(Protocol):
    """Decides admission for one lane, a group of requests that can affect each other."""

    def judge(self, times: np.ndarray, *extra_columns: np.ndarray) -> np.ndarray:
        """Evaluate the next requests, returning for each `NEVER` if admitted, or else the time it is blocked until."""


class SlidingWindowLimiter:
    """Admits at most `limit` requests in any closed interval of length `window`."""

    def __init__(self, limit: int, window: int) -> None:
        self._window = window
        self._latest = deque([NEVER] * limit, maxlen=limit)

    def closed_until(self) -> int:
        return self._latest[0] + self._window

    def admit(self, timestamp: int) -> None:
        self._latest.append(timestamp)

    def judge(self, times: np.ndarray) -> np.ndarray:
        """Admit up to `limit` requests per iteration: the first ones after the previous `limit` leave the window."""
        prior_times = latest_times = np.array(self._latest)
        offsets = np.arange(len(latest_times))
        is_admitted = np.zeros(len(times), bool)
        start = 0
        while start < len(times):
            first_eligible = np.maximum(
                times.searchsorted(latest_times + self._window, side="right"), start
            )
            indices = np.maximum.accumulate(first_eligible - offsets) + offsets
            start = indices[-1] + 1
            indices = indices[indices < len(times)]
            is_admitted[indices], latest_times = True, times[indices]
        admission_times = np.concatenate((prior_times, times[is_admitted]))
        self._latest.extend(admission_times[-len(offsets) :].tolist())
        return np.where(
            is_admitted, NEVER, admission_times[is_admitted.cumsum()] + self._window
        )


class ConversationUniquenessLimiter:
    """Admits a new payload unless its conversation had one stored within `window`, or the quota is exhausted.

    Conversations are evicted from the state after one window, and stored payloads after their last duplicate arrives.
    """

    DETAILS = ("arrived", "conversation", "payload", "last_copy")

    def __init__(
        self,
        window: int,
        rate_limiter_factory: Callable[[], SlidingWindowLimiter] | None = None,
    ) -> None:
        self._window = window
        self._quota = rate_limiter_factory() if rate_limiter_factory else None
        self.held_until: dict[str, int] = {STORED_PAYLOAD: FOREVER}
        self._expiring: list[tuple[int, str]] = []

    def judge(
        self, times, arrival_times, conversations, payloads, last_seen_times
    ) -> np.ndarray:
        """Check the quota against `times` and uniqueness against `arrival_times`. These differ for late requests."""
        decisions = np.full(len(times), FOREVER)
        run_bounds = _run_bounds(conversations)
        index = 0
        while index < len(times):
            while self._expiring and self._expiring[0][0] < arrival_times[index]:
                del self.held_until[heappop(self._expiring)[1]]
            if self._quota and times[index] <= self._quota.closed_until():
                index = times.searchsorted(self._quota.closed_until(), side="right")
            elif conversations[index] in self.held_until:
                first_eligible = arrival_times.searchsorted(
                    self.held_until[conversations[index]], side="right"
                )
                index = min(
                    first_eligible,
                    run_bounds[run_bounds.searchsorted(index, side="right")],
                )
            else:
                if self._quota:
                    self._quota.admit(times[index])
                if payloads[index] not in self.held_until:
                    self._hold(
                        conversations[index], arrival_times[index] + self._window
                    )
                    self._hold(payloads[index], last_seen_times[index])
                    decisions[index] = NEVER
                index += 1
        return decisions

    def _hold(self, key: str | None, expires_at: int) -> None:
        if key is not None:
            self.held_until[key] = expires_at
            heappush(self._expiring, (expires_at, key))


def judge_blocks(
    new_gate: Callable[[], AdmissionLimiter],
    batches: Batches,
    carried: Sequence[str] = (),
) -> Batches:
    """Run a limiter over each lane and yield a `closed_until` list per block, with nulls for admitted requests.

    Input must be sorted by `lane` and `block`, with one list column per limiter argument. Lanes are contiguous, so
    only the current lane's limiter is kept in memory. The `carried` columns bypass the limiter and pass through.
    """
    current_lane = limiter = None
    passthrough_columns = ["lane", "block", *carried]
    for batch in batches:
        lanes, list_columns = (
            batch["lane"].to_numpy(zero_copy_only=False),
            batch.drop_columns(passthrough_columns).columns,
        )
        offsets = (
            list_columns[0].offsets.to_numpy() - list_columns[0].offsets[0].as_py()
        )
        limiter_args = [
            values.flatten().to_numpy(zero_copy_only=False) for values in list_columns
        ]
        decisions = np.empty(offsets[-1], np.int64)
        for start, end in pairwise(_run_bounds(lanes)):
            if lanes[start] != current_lane:
                current_lane, limiter = lanes[start], new_gate()
            lane_slice = slice(offsets[start], offsets[end])
            decisions[lane_slice] = limiter.judge(
                *(values[lane_slice] for values in limiter_args)
            )
        closed_until = pa.ListArray.from_arrays(
            offsets, pa.array(decisions, mask=decisions == NEVER)
        )
        yield batch.select(passthrough_columns).append_column(
            "closed_until", closed_until
        )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end index of the last run."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))
