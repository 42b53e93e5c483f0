"""Find strings within edit distance 1 of each other by dynamic programming (DP) over a sorted list.

Row d of the edit distance matrix between a query and a candidate depends only on the candidate's
first d characters. Adjacent strings with a longest common prefix (LCP) of at least d share that row,
so it is computed once for the whole range. A range is pruned when every cell in its row exceeds 1
(Shang and Merrett, 1996). Only the three cells around the diagonal can be at most 1, so each row
stores just that band (Ukkonen, 1985). Queries are processed in batches, one row at a time.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.llm import ragged

# Maximum number of DP rows computed per step.
STEP_ROWS = 1 << 16
TOO_FAR = 2
NO_LETTER = -1


class _PrefixRanges(NamedTuple):
    """One trie level: the ranges of strings sharing a prefix of a given length, in list order."""

    first: np.ndarray
    alone: np.ndarray
    letter: np.ndarray
    # Offsets into this level that delimit the children of each range in the parent level.
    parts: np.ndarray
    # Ascending search key: parent range in the high bits, last prefix character in the low bits.
    address: np.ndarray

    def worth_a_row(
        self, parent_ids: np.ndarray, band: np.ndarray, query_chars: np.ndarray
    ) -> tuple:
        """Return paired DP row indices and child ranges that may stay within edit distance 1.

        A row that has already used its edit can only be extended by one of its ``query_chars``.
        Those few children are found by binary search; the rest are pruned without being read.
        """
        (exact_rows,) = np.nonzero(band[1] == 0)
        counts = (
            self.parts[parent_ids[exact_rows] + 1] - self.parts[parent_ids[exact_rows]]
        )
        is_active = (band == 1) & (band[1] > 0)
        for i, j in combinations(range(len(band)), 2):
            is_active[j] &= ~is_active[i] | (query_chars[i] != query_chars[j])
        edited_rows = is_active.nonzero()[1]
        search_keys = (parent_ids[edited_rows] << 32) + query_chars[is_active]
        child_ids = self.address.searchsorted(search_keys)
        exists = self.address.take(child_ids, mode="clip") == search_keys
        all_children = ragged.expand_ranges(self.parts[parent_ids[exact_rows]], counts)
        return np.append(exact_rows.repeat(counts), edited_rows[exists]), np.append(
            all_children, child_ids[exists]
        )


class SortedStringList:
    """An index of strings that are distinct and in code-point order within each run of equal ``groups``."""

    def __init__(self, groups: np.ndarray, strings: pa.Array):
        utf32_bytes = ragged.to_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
        self.lengths = pc.utf8_length(strings).to_numpy()
        ends = np.cumsum(self.lengths)
        # Pad each string: a band can read two positions past a query's end and one before its start.
        self._letters = np.insert(
            np.frombuffer(utf32_bytes, np.int32), ends.repeat(3), NO_LETTER
        )
        self._starts = ends - self.lengths + 3 * np.arange(len(ends))
        successors = 1 + np.flatnonzero(groups[1:] == groups[:-1])
        self._lcp = np.full(len(groups), -1)
        self._lcp[successors] = self.common_prefixes(successors - 1, successors)
        self._long_enough, self._group = (
            np.arange(len(groups)),
            np.cumsum(self._lcp < 0) - 1,
        )
        self._levels: list[_PrefixRanges] = []
        self.rows_computed = 0

    def common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of distinct strings at indices ``a`` and ``b``."""
        prefix_lengths = np.zeros(len(a), np.int64)
        pairs = np.arange(len(a))
        a, b = self._starts[a], self._starts[b]
        while len(pairs):
            is_match = (self._letters[a] == self._letters[b]) & (
                self._letters[a] != NO_LETTER
            )
            pairs = pairs[is_match]
            a = a[is_match] + 1
            b = b[is_match] + 1
            prefix_lengths[pairs] += 1
        return prefix_lengths

    def _ranges(self, depth: int) -> _PrefixRanges:
        """Return prefix ranges, split wherever the LCP with the previous string is below ``depth``."""
        while (level := len(self._levels)) <= depth:
            string_ids = self._long_enough[self.lengths[self._long_enough] >= level]
            range_starts = np.flatnonzero(self._lcp[string_ids] < level)
            first_ids = string_ids[range_starts]
            is_singleton = np.diff(range_starts, append=len(string_ids)) == 1
            parent_first_ids = self._levels[-1].first if level else first_ids
            child_offsets = np.append(
                np.searchsorted(first_ids, parent_first_ids), len(first_ids)
            )
            last_chars = self._letters[self._starts[first_ids] + level - 1]
            search_keys = (ragged.owners(child_offsets) << 32) + last_chars
            self._levels.append(
                _PrefixRanges(
                    first_ids, is_singleton, last_chars, child_offsets, search_keys
                )
            )
            self._long_enough = string_ids
        return self._levels[depth]

    def _next_rows(
        self, depth: int, queries: np.ndarray, parent_ids: np.ndarray, band: np.ndarray
    ):
        """Compute the DP rows for the child ranges of ``parent_ids``, omitting pruned ranges."""
        ranges = self._ranges(depth)
        query_chars = self._letters[
            self._starts[queries] + np.arange(depth - 2, depth + 1)[:, None]
        ]
        parent_rows, child_ids = ranges.worth_a_row(parent_ids, band, query_chars)
        prev_band = band.take(parent_rows, axis=1)
        next_band = prev_band + (
            query_chars.take(parent_rows, axis=1) != ranges.letter[child_ids]
        )
        np.minimum(next_band[:2], prev_band[1:] + 1, out=next_band[:2])
        for cell in (1, 2):
            np.minimum(next_band[cell], next_band[cell - 1] + 1, out=next_band[cell])
        self.rows_computed += len(child_ids)
        viable_rows = np.flatnonzero(next_band.min(axis=0) < TOO_FAR)
        queries = queries[parent_rows[viable_rows]]
        child_ids = child_ids[viable_rows]
        not_self_match = ~ranges.alone[child_ids] | (ranges.first[child_ids] != queries)
        return (
            queries[not_self_match],
            child_ids[not_self_match],
            next_band[:, viable_rows[not_self_match]],
        )

    def _ending(
        self, depth: int, queries: np.ndarray, range_ids: np.ndarray, band: np.ndarray
    ):
        """Return the query and string indices whose DP matrix ends at ``depth`` with distance 1."""
        candidates = self._ranges(depth).first[range_ids]
        final_cells = self.lengths[queries] - depth + 1
        completed = np.flatnonzero(
            (self.lengths[candidates] == depth) & (abs(final_cells - 1) <= 1)
        )
        matches = completed[band[final_cells[completed], completed] == 1]
        return queries[matches], candidates[matches]

    def one_edit_from(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, match) indices for strings in the same group at edit distance 1."""
        initial_state = (
            queries,
            self._group[queries],
            np.int8([[TOO_FAR], [0], [1]]).repeat(len(queries), 1),
        )
        yield self._ending(0, *initial_state)
        stack = [(1, *initial_state)]
        while stack:
            depth, *state = stack.pop()
            child_offsets = self._ranges(depth).parts
            parent_ids = state[1]
            max_rows = (child_offsets[parent_ids + 1] - child_offsets[parent_ids]).sum()
            if max_rows > STEP_ROWS and len(parent_ids) > 1:
                halves = (np.array_split(array, 2, axis=-1) for array in state)
                stack += [(depth, *half) for half in zip(*halves)]
            elif max_rows:
                state = self._next_rows(depth, *state)
                yield self._ending(depth, *state)
                stack.append((depth + 1, *state))
