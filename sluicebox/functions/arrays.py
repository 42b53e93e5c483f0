"""Vector and itemset operations on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    collect_list,
    concat,
    expr,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: str, right: str, end: int, start: int = 0) -> Column:
    """Compute the dot product of two short vector columns, unrolled to allow codegen."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(start, end)))


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two dense vectors of equal length."""
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def to_itemset(words: Column) -> Column:
    """Return the canonical itemset: distinct non-null words sorted by code point."""
    return sort_array(array_distinct(array_compact(words)))


def is_subset(words: Column, superset: Column) -> Column:
    """Check whether ``superset`` contains every element of ``words``."""
    return size(array_except(words, superset)) == 0


def itemset_union(left: Column, right: Column) -> Column:
    """Return the union of two itemsets in canonical form."""
    return sort_array(array_union(left, right))


def format_itemset(words: Column) -> Column:
    """Format an itemset as ``(a, b)``."""
    return concat(lit("("), array_join(words, ", "), lit(")"))


def collect_in_order(position: Column, value: Column) -> Column:
    """Collect a group's values in ascending ``position`` order. Use only on bounded groups."""
    entries = collect_list(struct(position.alias("position"), value.alias("value")))
    return sort_array(entries)["value"]
