"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations
from operator import mul

import numpy as np


def tokenize(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def make_ngrams(words: list[str], n: int) -> list[tuple]:
    starts = range(max(len(words) - n + 1, bool(words)))
    return [tuple(words[start : start + n]) for start in starts]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def near_duplicates(
    docs: list[tuple], shingle_size: int, percent: int = 80
) -> list[tuple]:
    shingle_sets = {
        doc_id: set(make_ngrams(tokenize(text), shingle_size)) for doc_id, text in docs
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(shingle_sets)
    ]


def embedding_duplicates(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and any(vector or [])
            and np.isfinite(np.array(vector, float)).all()
        ):
            groups[label, len(vector)][vec_id] = np.array(vector) / np.linalg.norm(
                vector
            )
    for group in groups.values():
        ids = np.array(list(group))
        unit_vectors = np.array(list(group.values()))
        edges += ids[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
        ].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    roots = components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in sorted(roots.items())
    ]


def benchmark_overlap(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched item ids."""
    pattern = "[0-9a-z\x80-\U0010ffff]+"
    inverted_index = defaultdict(set)
    for item_id, text in items:
        for ngram in make_ngrams(tokenize(text, pattern), window):
            inverted_index[ngram].add(item_id)
    ngram_sizes = set(map(len, inverted_index))
    results = []
    for doc_id, text in docs:
        words = tokenize(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if item_ids := inverted_index.get(tuple(words[start : start + n])):
                    matched_positions.update(range(start, start + n))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_ids - {None}),
            )
        )
    return results


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def spelling_variants(counts: dict[str, int], dominance: float) -> list[tuple]:
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and edit_distance(a, b) == 1:
            neighbours[a].append(b)
            neighbours[b].append(a)
    best_matches = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbours.items()
        if variants
    }
    corrections = {
        word: best
        for word, best in best_matches.items()
        if counts[best] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def hard_negatives(
    rows: list[tuple], anchors: Iterable[int], percent=(50, 95)
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in anchors:
        scores = {
            vec_id: sum(map(mul, vectors[anchor], vector))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [
            vec_id for vec_id in ranked_ids if labels[vec_id] != labels[anchor]
        ]
        for positive in [
            vec_id for vec_id in ranked_ids if labels[vec_id] == labels[anchor]
        ][:5]:
            low, high = (pct * scores[positive] for pct in percent)
            candidates = [
                vec_id for vec_id in negatives if low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(candidates[:3], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)
