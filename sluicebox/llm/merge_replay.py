"""Vectorised byte-pair encoding (BPE) that applies merges to a batch of words in rank order.

All words share one linked list of tokens. An inverted index maps each mergeable token pair to its
positions. Each merge is applied at all of its positions in one step, and only the new pairs formed
with its two neighbours are added to the index. The cost therefore scales with the number of merges
applied, regardless of word length.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.llm import ragged

# Sentinels: the token at word boundaries and merged positions, and the rank of an unmergeable pair.
NO_TOKEN, NEVER = -1, np.iinfo(np.int32).max
# With at least this many new entries, sorting by rank is faster than inserting them one by one.
BULK_ENTRIES = 2_000


class Ranks:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        merges = sorted(
            ((ranks[token[:split]] << 32) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = zip(*merges, (np.iinfo(np.int64).max, NEVER))
        self._pairs = np.array(pairs)
        self._merged = np.array(merged, np.int32)

    @classmethod
    def read(cls, path: str) -> "Ranks":
        """Read a vocabulary file with one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def of_pairs(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or ``NEVER`` if it cannot be merged."""
        pairs = (np.int64(left) << 32) + right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NEVER)


class PairIndex:
    """Inverted index from merge rank to token pair positions. Entries may be stale."""

    def __init__(self):
        self._positions: dict[int, array] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def _open(self, rank: int) -> array:
        heapq.heappush(self._ranks, rank)
        return self._positions.setdefault(rank, array("q"))

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Index the positions of mergeable pairs."""
        mergeable = ranks != NEVER
        get_bucket = self._positions.get
        ranks = ranks[mergeable]
        positions = positions[mergeable]
        if len(ranks) < BULK_ENTRIES:
            for rank, position in zip(ranks.tolist(), positions.tolist()):
                (get_bucket(rank) or self._open(rank)).append(position)
            return
        order = ranks.argsort()
        starts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        for rank, group in zip(
            ranks[order[starts]].tolist(), np.split(positions[order], starts[1:])
        ):
            (get_bucket(rank) or self._open(rank)).frombytes(group.tobytes())

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions in ascending order."""
        rank = heapq.heappop(self._ranks)
        return rank, np.sort(np.frombuffer(self._positions.pop(rank), np.int64))


def _select_non_overlapping(left: np.ndarray, right: np.ndarray) -> np.ndarray | slice:
    """Select pairs to merge, taking every other one from the left in overlaps such as ``aaaaa``."""
    overlaps = left[1:] == right[:-1]
    if not overlaps.any():
        return slice(None)
    indices = np.arange(len(left))
    return (
        indices - np.maximum.accumulate(indices * np.append(True, ~overlaps))
    ) % 2 == 0


class MergeState:
    """Linked list of tokens, each stored at its first byte with the rank of the pair it starts."""

    def __init__(self, words: pa.Array, ranks: Ranks):
        data, offsets = ragged.to_bytes(words)
        self.ranks = ranks
        self.gaps = offsets + np.arange(len(offsets))
        self.token = np.insert(ranks.of_byte[data], offsets, NO_TOKEN)
        positions = np.arange(len(self.token))
        self.previous = positions - 1
        self.next = positions + 1
        self.pair = ranks.of_pairs(self.token, np.roll(self.token, -1))
        self.index = PairIndex()
        self.index.add(self.pair, positions)

    def _in_turn(self, left: np.ndarray, preempts: np.ndarray) -> np.ndarray:
        """Return a mask of the merges with no earlier preempting merge in the same word."""
        word_start = left.searchsorted(self.gaps[self.gaps.searchsorted(left) - 1])
        prefix_counts = np.cumsum(preempts) - preempts
        return prefix_counts == prefix_counts[word_start]

    def _merge(self, rank: int, left: np.ndarray) -> None:
        left = left[_select_non_overlapping(left, self.next[left])]
        right = self.next[left]
        prev_pos = self.previous[left]
        next_pos = self.next[right]
        prev_tokens = self.token[prev_pos]
        adjacent = np.flatnonzero(prev_pos[1:] == right[:-1])
        prev_pos[adjacent + 1], prev_tokens[adjacent + 1] = left[adjacent], rank
        prev_ranks = self.ranks.of_pairs(prev_tokens, rank)
        next_ranks = self.ranks.of_pairs(rank, self.token[next_pos])
        # A new lower-rank pair has priority and may consume a token of a later merge in its word.
        preempts = np.minimum(prev_ranks, next_ranks) < rank
        if preempts.any() and not (is_ready := self._in_turn(left, preempts)).all():
            return self._merge(rank, left[is_ready])
        self.token[left], self.token[right], self.pair[right] = rank, NO_TOKEN, NEVER
        self.next[left], self.previous[next_pos] = next_pos, left
        self.pair[left], self.pair[prev_pos] = next_ranks, prev_ranks
        next_ranks[adjacent] = NEVER
        self.index.add(
            np.concatenate([prev_ranks, next_ranks]), np.concatenate([prev_pos, left])
        )

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self.index:
            rank, positions = self.index.pop()
            if len(positions := positions[self.pair[positions] == rank]):
                self._merge(rank, positions)
                if len(deferred := positions[self.pair[positions] == rank]):
                    self.index.add(self.pair[deferred], deferred)
        remaining = np.flatnonzero(self.token != NO_TOKEN)
        return ragged.to_lists(self.token[remaining], remaining.searchsorted(self.gaps))


def encode_words(words: pa.Array, ranks: Ranks) -> pa.ListArray:
    """Return each word's token ids. A word in the vocabulary maps to its id, bypassing merges."""
    vocab_ids = pc.index_in(words.cast(pa.large_binary()), ranks.tokens)
    is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
    singletons = ragged.to_lists(vocab_ids.drop_null(), np.arange(is_token.sum() + 1))
    merged = MergeState(words.filter(~is_token), ranks).run()
    return pa.concat_arrays([merged, singletons]).take(
        np.argsort(is_token.argsort(kind="stable"))
    )
