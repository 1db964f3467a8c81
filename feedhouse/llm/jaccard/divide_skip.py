"""T-occurrence search: find the records that appear in posting lists with a total weight of at least T.

Implements MergeSkip and DivideSkip (Li, Lu and Lu, ICDE 2008). A posting list's weight is the
number of shingles that share that exact list.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The cost of a probe relative to a heap operation. It is low here because probes are vectorised.
_PROBE_COST = 0.002

# Candidates that can no longer reach the minimum overlap are pruned after about this many probes.
_PROBES_PER_STEP = 4096


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge ascending posting lists and yield (record, weight) where the weight is at least `min_overlap`."""
    heap = [
        (records[0], list_index, 0)
        for list_index, records in enumerate(posting_lists)
        if records
    ]
    heapify(heap)
    while heap:
        popped, weight = [], 0
        while heap and (weight < min_overlap or heap[0][0] == popped[-1][0]):
            popped.append(heappop(heap))
            weight += weights[popped[-1][1]]
        if weight < min_overlap:
            return
        # Records before the last one popped cannot reach `min_overlap`, so all popped lists skip ahead to it.
        target = popped[-1][0]
        if popped[0][0] == target:
            yield target, weight
            target += 1
        for _, list_index, position in popped:
            records = posting_lists[list_index]
            position = bisect_left(records, target, position)
            if position < len(records):
                heappush(heap, (records[position], list_index, position))


class InvertedIndex:
    """Posting lists over records 0 to `n_records` - 1, concatenated into one sorted array."""

    def __init__(self, list_ids: np.ndarray, records: np.ndarray, n_records: int):
        self._count = n_records
        self._postings = np.sort(list_ids * n_records + records)

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_overlap: int,
        record_range: range,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the records in `record_range` that reach `min_overlap` in the given lists, and their overlaps."""
        bases = list_ids * self._count
        starts = self._postings.searchsorted(bases + record_range.start)
        ends = self._postings.searchsorted(bases + record_range.stop)
        longest_first = np.argsort(starts - ends, kind="stable")[
            : np.count_nonzero(ends > starts)
        ]
        cumulative_weights = np.cumsum(weights[longest_first])
        if not len(cumulative_weights) or cumulative_weights[-1] < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (_PROBE_COST * math.log2((ends - starts).max()) + 1),
        )
        long_indices, short_indices = np.split(
            longest_first, [cumulative_weights.searchsorted(max_long_weight, "right")]
        )
        unprobed_weight = int(weights[long_indices].sum())
        short_lists = [
            (self._postings[starts[i] : ends[i]] - bases[i]).tolist()
            for i in short_indices
        ]
        candidates = list(
            merge_skip(
                short_lists,
                weights[short_indices].tolist(),
                min_overlap - unprobed_weight,
            )
        )
        records, overlaps = np.array(candidates, np.int64).reshape(-1, 2).T

        while len(long_indices) and len(records):
            long_indices, probe_indices = np.split(
                long_indices,
                [max(0, len(long_indices) - 1 - _PROBES_PER_STEP // len(records))],
            )
            overlaps = overlaps + weights[probe_indices] @ self.holds(
                list_ids[probe_indices], records
            )
            unprobed_weight -= weights[probe_indices].sum()
            is_candidate = overlaps + unprobed_weight >= min_overlap
            records = records[is_candidate]
            overlaps = overlaps[is_candidate]
        return records, overlaps

    def holds(self, list_ids: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Check by binary search whether each posting list (row) contains each record (column)."""
        lookup_keys = (list_ids * self._count)[:, None] + records
        return (
            self._postings.take(self._postings.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
