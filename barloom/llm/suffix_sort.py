"""Deep-shallow suffix sorting of a single shard.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Suffixes are
bucketed by their first two bytes and sorted with multikey quicksort to a shallow depth. Each group still tied at that
depth is sorted with a blind trie, which needs one long comparison per suffix. Groups too large for a trie continue
with quicksort until they are small enough. Every step is vectorized across all groups.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.arrays import changes, sliding_uint64, counts_to_offsets, ranges

SHALLOW_BYTES = 16
TRIE_MEMBERS = 24

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array and a mask of the entries that tie with their predecessor. ``depth`` must be at least 8,
    and every suffix must have at least that many bytes.
    """
    keys = sliding_uint64(data, ">").astype(np.uint64)
    buckets = (keys[starts] >> 48).astype(np.uint16)
    bucket_order = np.argsort(buckets, kind="stable")
    order = np.empty_like(starts)
    ties = np.zeros(len(starts), bool)

    # Each active (unsorted) group has an offset in the result, a size and a known common prefix length (LCP) in bytes.
    suffixes, offset = starts[bucket_order], np.flatnonzero(
        changes(buckets[bucket_order])
    )
    size, lcp = np.diff(offset, append=len(starts)), np.zeros_like(offset)
    deep_offsets = [offset[:0]]
    deep_sizes = [size[:0]]
    rng = np.random.default_rng(0)
    while len(suffixes):
        sort_keys = keys[suffixes + np.repeat(np.minimum(lcp, depth - 8), size)]
        suffixes, counts = _partition(suffixes, sort_keys, size, rng)
        offset = np.concatenate(
            [offset, offset + counts[0], offset + counts[0] + counts[1]]
        )
        size, lcp = np.concatenate(counts), np.concatenate([lcp, lcp + 8, lcp])

        is_active = (size > np.where(lcp < SHALLOW_BYTES, 1, TRIE_MEMBERS)) & (
            lcp < depth
        )
        keep_mask = np.repeat(is_active, size)
        done = np.flatnonzero(~is_active & (size > 0))
        order[ranges(offset[done], size[done])] = suffixes.compress(~keep_mask)
        done = done[size[done] > 1]
        equal = done[lcp[done] >= depth]
        deep = done[lcp[done] < depth]
        ties[ranges(offset[equal] + 1, size[equal] - 1)] = True
        deep_offsets.append(offset[deep])
        deep_sizes.append(size[deep])
        suffixes, (offset, size, lcp) = suffixes.compress(keep_mask), (
            x.compress(is_active) for x in (offset, size, lcp)
        )

    size = np.concatenate(deep_sizes)
    if len(size):
        positions = ranges(np.concatenate(deep_offsets), size)
        suffixes = order[positions]
        ranks, deep_ties = _BlindTries(data, suffixes, size, depth).ranks()
        order[positions[ranks]], ties[positions[ranks]] = suffixes, deep_ties
    return order, ties


def _partition(
    suffixes: np.ndarray, keys: np.ndarray, size: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Partition each group on a random pivot. Return all lesser, then equal, then greater parts, and their sizes."""
    offsets = counts_to_offsets(size)[:-1]
    pivot = np.repeat(
        keys[offsets + (rng.random(len(size)) * size).astype(np.int64)], size
    )
    is_less, is_greater = keys < pivot, keys > pivot
    n_less, n_greater = (
        np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (is_less, is_greater)
    )
    parts = [
        suffixes.compress(mask)
        for mask in (is_less, ~(is_less | is_greater), is_greater)
    ]
    return np.concatenate(parts), [n_less, size - n_less - n_greater, n_greater]


class _BlindTries:
    """One compacted binary (Patricia) trie per group. A branch node stores only the index of the bit it tests.

    Member i is node i, and the branch created when it is inserted is node n + i. ``links`` holds the two children of
    every node, followed by the root of every group.
    """

    def __init__(
        self, data: np.ndarray, members: np.ndarray, size: np.ndarray, depth: int
    ) -> None:
        self.data = data
        self.members = members
        self.prefixes = sliding_window_view(data, depth)
        self.n, self.end = len(members), 8 * depth
        self.first = counts_to_offsets(size)[:-1]
        self.links = np.concatenate([np.zeros(4 * self.n, np.int64), self.first])
        self.tested_bit = np.full(2 * self.n, self.end)
        self.weight = np.ones(2 * self.n, np.int64)
        # Equal members share a leaf, where they are kept in insertion order.
        self.leaf, self.arrival = np.arange(self.n), np.zeros(self.n, np.int64)
        groups = np.arange(len(size))
        for i in range(1, size.max()):
            groups = groups[size[groups] > i]
            self._insert(self.first[groups] + i, 4 * self.n + groups)

    def _bits(self, member_ids: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (self.data[self.members[member_ids] + (bit >> 3)] >> (7 - (bit & 7))) & 1

    def _descend(
        self,
        member_ids: np.ndarray,
        roots: np.ndarray,
        limit: np.ndarray,
        added_weight: int,
    ) -> np.ndarray:
        """Follow each member's bits and return the link to a leaf or to the first branch testing a bit >= ``limit``."""
        link = roots.copy()
        active = np.arange(len(member_ids))
        while len(
            active := active[self.tested_bit[self.links[link[active]]] < limit[active]]
        ):
            node = self.links[link[active]]
            self.weight[node] += added_weight
            link[active] = 2 * node + self._bits(
                member_ids[active], self.tested_bit[node]
            )
        return link

    def _insert(self, member_ids: np.ndarray, roots: np.ndarray) -> None:
        """Insert members by descending to a leaf, finding the first bit that differs from it, and branching there."""
        nearest = self.links[
            self._descend(member_ids, roots, np.full(len(member_ids), self.end), 0)
        ]
        difference = (
            self.prefixes[self.members[member_ids]]
            ^ self.prefixes[self.members[nearest]]
        )
        byte = (difference != 0).argmax(axis=1)
        mask = difference[np.arange(len(member_ids)), byte]
        bit = np.where(mask == 0, self.end, 8 * byte + _LEADING_ZEROS[mask])
        link = self._descend(member_ids, roots, bit, 1)

        duplicates = member_ids[mask == 0]
        leaves = nearest[mask == 0]
        self.leaf[duplicates], self.arrival[duplicates] = leaves, self.weight[leaves]
        self.weight[leaves] += 1

        member_ids = member_ids[mask != 0]
        link = link[mask != 0]
        bit = bit[mask != 0]
        branch = self.n + member_ids
        subtree = self.links[link]
        side = self._bits(member_ids, bit)
        self.tested_bit[branch], self.weight[branch] = bit, self.weight[subtree] + 1
        (
            self.links[link],
            self.links[2 * branch + side],
            self.links[2 * branch + 1 - side],
        ) = (branch, member_ids, subtree)

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's rank in left-to-right leaf order and whether it ties with its predecessor."""
        start = np.zeros(2 * self.n, np.int64)
        nodes = self.links[4 * self.n :]
        start[nodes] = self.first
        while len(nodes := nodes[nodes >= self.n]):
            left = self.links[2 * nodes]
            right = self.links[2 * nodes + 1]
            start[left], start[right] = start[nodes], start[nodes] + self.weight[left]
            nodes = np.concatenate([left, right])
        return start[self.leaf] + self.arrival, self.arrival > 0
