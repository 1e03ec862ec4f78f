"""Suffix array construction by grouping (GSACA), without recursion or lexicographic renaming.

Based on Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (CPM 2016). Phase 1
processes suffix groups in descending order and leaves the suffixes grouped by their longest Lyndon prefix. Phase 2
induces the order within each group from the suffixes that are already sorted.

Each phase is a sequence of small steps. To vectorize them, many independent texts, called lanes, are concatenated
and processed in lockstep. Every position is visited once per phase.
"""

import numpy as np

from tallylake.llm.arrays import concat_ranges, runs

LANE_SENTINEL = 0


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as positions in ``symbols``.

    Every lane must end with ``LANE_SENTINEL``, and its other symbols must be positive.
    """
    ends = (symbols == LANE_SENTINEL).nonzero()[0]
    starts = np.concatenate([[0], ends[:-1] + 1])
    groups = _SuffixGroups(symbols, np.repeat(np.arange(len(ends)), ends - starts + 1))
    next_smaller = _group_by_lyndon_prefix(groups, starts, ends)
    return _induce_suffix_order(groups.of, next_smaller, starts, ends)


class _SuffixGroups:
    """Ordered groups of suffixes, initially grouped by first symbol within each lane.

    A group occupies consecutive slots of ``order``. Its id is its first slot, so ids sort in group order.
    """

    def __init__(self, symbols: np.ndarray, lane_ids: np.ndarray):
        self.order, keys = _sort_by_key(
            lane_ids * (int(symbols.max()) + 1) + symbols, np.arange(len(symbols))
        )
        group_ids, sizes = runs(keys)
        self.slot, self.of, self.size = np.empty((3, len(symbols)), np.intp)
        self.slot[self.order] = np.arange(len(symbols))
        self.of[self.order] = np.repeat(group_ids, sizes)
        self.size[group_ids] = sizes

    def promote(self, suffixes: np.ndarray, priorities: np.ndarray) -> None:
        """Move ``suffixes`` to new groups directly after the rest of their current group, in ascending priority."""
        suffixes, keys = _sort_by_key(
            self.of[suffixes] * (int(priorities.max()) + 1) + priorities, suffixes
        )
        starts, n_moved = runs(old_groups := self.of[suffixes])
        old_groups = old_groups[starts]
        self.size[old_groups] = n_remaining = self.size[old_groups] - n_moved
        old_slots = self.slot[suffixes]
        new_slots = concat_ranges(old_groups + n_remaining, n_moved)

        self.order[old_slots] = -1
        displaced = (occupants := self.order[new_slots])[occupants >= 0]
        free_slots = old_slots[old_slots < np.repeat(old_groups + n_remaining, n_moved)]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[new_slots], self.slot[suffixes] = suffixes, new_slots

        starts, sizes = runs(keys)
        self.of[suffixes] = np.repeat(new_slots[starts], sizes)
        self.size[new_slots[starts]] = sizes


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Phase 1: refine ``groups`` and return each position's next smaller suffix, where its Lyndon prefix ends."""
    # Doubly linked list of unvisited positions. All are in lower groups, so the links give the nearest smaller suffixes.
    left = np.roll(np.arange(len(groups.order)), 1)
    right = np.arange(1, len(groups.order) + 1)
    group_ends = ends + 1
    while (active := group_ends > starts + 1).any():
        starts = starts[active]
        group_ends = group_ends[active]
        group_starts = groups.of[groups.order[group_ends - 1]]
        members = np.sort(
            groups.order[concat_ranges(group_starts, group_ends - group_starts)]
        )
        # Members that are adjacent in the list share their previous smaller suffix, and all extend its prefix.
        is_chain_start = np.ones(len(members), bool)
        np.not_equal(left[members[1:]], members[:-1], out=is_chain_start[1:])
        chain_starts, lengths = runs(is_chain_start.cumsum())
        previous_smaller = left[members[chain_starts]]
        successors = right[members[chain_starts + lengths - 1]]
        right[previous_smaller], left[successors] = successors, previous_smaller
        groups.promote(previous_smaller, lengths)
        group_ends = group_starts
    right[ends] = len(right)
    return right


def _induce_suffix_order(
    group_ids: np.ndarray,
    next_smaller: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Phase 2: order suffixes that share a Lyndon prefix by the suffixes following it, which are already sorted."""
    dependents, _ = _sort_by_key(next_smaller, np.arange(len(group_ids)))
    n_dependents = np.bincount(next_smaller)
    dependent_offsets = n_dependents.cumsum() - n_dependents
    result = np.empty_like(group_ids)
    free_slot = np.arange(len(group_ids))
    result[starts] = ends
    slots = starts
    while len(slots):
        current = result[slots]
        induced = dependents[
            concat_ranges(dependent_offsets[current], n_dependents[current])
        ]
        targets = free_slot[groups := group_ids[induced]]
        result[targets], free_slot[groups] = induced, targets + 1
        active = slots < ends
        slots, ends = slots[active] + 1, ends[active]
    return result


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``positions`` and ``keys`` sorted by key. Sorting packed integers is several times faster than argsort."""
    bits = int(positions.max()).bit_length()
    packed = np.sort(keys << bits | positions)
    return packed & ((1 << bits) - 1), packed >> bits
