"""Pure Python reference implementations that share no code with the library or its SQL."""

import math
from collections import defaultdict
from collections.abc import Iterable
from hashlib import md5
from statistics import correlation, fmean

import pyarrow.parquet as pq


def read_parquet_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def digest(seed: int, key: object) -> str:
    return md5(f"{seed}:{key}".encode()).hexdigest()


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_frequent_itemsets(
    baskets: list[set], min_support: int
) -> dict[frozenset, int]:
    words, frequent, level = set().union(*baskets), {}, {frozenset()}
    while level:
        candidates = {itemset | {word} for itemset in level for word in words - itemset}
        supports = {
            itemset: sum(itemset <= basket for basket in baskets)
            for itemset in candidates
        }
        level = {
            itemset: support
            for itemset, support in supports.items()
            if support >= min_support
        }
        frequent |= level
    return frequent


class ItemModel:
    def __init__(self, train: list[tuple]):
        valid_ratings = [
            ((u, b), s)
            for u, b, s in train
            if u and b and s is not None and math.isfinite(s)
        ]
        self.users = defaultdict(dict)
        self.businesses = defaultdict(dict)
        for (user, business), stars in group_by_key(valid_ratings).items():
            self.users[user][business] = self.businesses[business][user] = fmean(stars)
        self.overall = fmean(
            stars for ratings in self.users.values() for stars in ratings.values()
        )

    def similarity(self, a: str, b: str) -> float:
        common_users = self.businesses[a].keys() & self.businesses[b].keys()
        left, right = (
            [self.businesses[business][user] for user in common_users]
            for business in (a, b)
        )
        return correlation(left, right) if len(set(left)) > 1 < len(set(right)) else 0.0

    def neighbours(self) -> dict[tuple, float]:
        similarities = {
            (a, b): self.similarity(a, b)
            for a in self.businesses
            for b in self.businesses
        }
        return {pair: value for pair, value in similarities.items() if value > 1e-9}

    def evidence(self, user: str, business: str) -> tuple[int, float]:
        """Return the number of neighbours the user rated and their similarity-weighted mean rating."""
        rated = [
            (stars, self.similarity(business, other))
            for other, stars in self.users[user].items()
        ]
        neighbours = [pair for pair in rated if pair[1] > 1e-9]
        return len(neighbours), fmean(*zip(*neighbours)) if neighbours else math.nan

    def top_ten(self, user: str) -> list[tuple[str, float, int]]:
        unrated = self.businesses.keys() - self.users[user]
        candidates = {business: self.evidence(user, business) for business in unrated}
        ranked = sorted(
            (-round(p, 9), -n, business, p)
            for business, (n, p) in candidates.items()
            if n >= 5
        )
        return [
            (business, prediction, -neg_count)
            for _, neg_count, business, prediction in ranked[:10]
        ]

    def predictions(self, warm_pairs: Iterable[tuple]) -> dict[tuple, float]:
        predicted = {}
        for user, business in warm_pairs:
            count, weighted_mean = self.evidence(user, business)
            means = [
                fmean(ratings.values())
                for ratings in (self.users[user], self.businesses[business])
            ]
            fallback = (
                0.6 * self.overall + 0.4 * weighted_mean if count else fmean(means)
            )
            predicted[user, business] = weighted_mean if count >= 5 else fallback
        return predicted
