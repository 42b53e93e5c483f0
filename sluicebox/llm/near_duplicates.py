"""Near-duplicate document detection using b-bit MinHash, verified on full shingle sets.

1. Sketch every text in one pass. Texts with identical shingle sets collapse into one *node*.
2. Compare the 64-byte signatures of nodes that share an LSH band. Candidate pairs connect the nodes
   into *candidate groups* (the ``family`` column); most nodes belong to none.
3. Compute full shingle sets only for group members, once each, however many bands they share.
4. Verify each group in a single task if it fits. Larger groups are first split on their members'
   rarest shingles, which prunes documents that share only boilerplate or are too heavily edited.
   Groups that remain large are partitioned into blocks with a few shared anchors, which connects
   most copies in linear time. Members outside the largest component are then compared with the
   whole group, tile by tile, so no edge is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from sluicebox.llm import ragged
from sluicebox.llm.components import (
    LINKS,
    connected_components,
    merge_labels,
    with_component_ids,
    with_roots,
)
from sluicebox.llm.kernels import apply_text_kernel
from sluicebox.llm.minhash import SKETCH_SCHEMA, MinHash, signature_matrix
from sluicebox.llm.tiles import replicate_to_tiles, map_tiles
from sluicebox.llm.verdicts import join_one_row_per_key, row_key, drop_rows_by_key
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize, materialize_with_cleanup

# Nodes in a bucket above this size join one candidate group without a signature comparison.
CROWDED_BUCKET = 256
# Target shingle count per block, and the minimum count per member when sizing blocks.
BLOCK_SHINGLES = 1 << 19
MIN_MEMBER_SHINGLES = 512
# About one in this many members of a block is an anchor, in addition to the group's hub.
ANCHOR_SHARE = 32
# Number of size classes per doubling of set size, used to summarise the sets containing a shingle.
SIZE_CLASSES = 16


def _find_candidate_edges(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs in each bucket that have similar signatures."""
    for batch in batches:
        ids, offsets = ragged.from_lists(batch["nodes"])
        signatures = signature_matrix(batch["signatures"].flatten())
        nodes, node_idx = np.unique(ids, return_inverse=True)
        labels = np.arange(len(nodes))
        rows = np.arange(len(ids))
        bucket_end = offsets[1:][ragged.owners(offsets)]
        for gap in range(1, np.diff(offsets).max()):
            rows = rows[rows + gap < bucket_end[rows]]
            unmerged = rows[labels[node_idx[rows]] != labels[node_idx[rows + gap]]]
            similar = unmerged[
                scheme.may_link(signatures[unmerged], signatures[unmerged + gap])
            ]
            labels = merge_labels(labels, node_idx[similar], node_idx[similar + gap])
        is_non_root = nodes[labels] != nodes
        yield pa.record_batch(
            [nodes[is_non_root], nodes[labels][is_non_root]], ["a", "b"]
        )


def _build_candidate_groups(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each candidate ``node``, its group (``family``) and total bucket size (``company``)."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        count("*").alias("rows"), F.min("node").alias("first")
    )
    buckets = materialize(sizes.filter("rows > 1"))
    collisions = materialize(lookup_join(entries, buckets, ["bucket"], sizes=buckets))
    is_oversized = col("rows") > CROWDED_BUCKET
    signatures = collisions.filter(~is_oversized).join(
        nodes.select("node", "signature"), "node"
    )
    grouped = signatures.groupBy("bucket").agg(
        expr("collect_list((node, signature)) AS members")
    )
    grouped = grouped.selectExpr(
        "members.node AS nodes", "members.signature AS signatures"
    )
    candidate_edges = grouped.mapInArrow(partial(_find_candidate_edges, scheme), LINKS)
    edges = candidate_edges.union(
        collisions.filter(is_oversized).select("node", "first")
    ).distinct()
    bucket_totals = collisions.groupBy("node").agg(F.sum("rows").alias("company"))
    return (
        connected_components(edges).toDF("node", "family").join(bucket_totals, "node")
    )


def _with_shingle_sets(
    members: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    joined = join_one_row_per_key(texts, members).withColumn("text", col("row.text"))
    full_set = apply_text_kernel(scheme.full_sets, "shingles binary")["shingles"].alias(
        "shingles"
    )
    return joined.select(
        "family", "node", "company", "n_shingles", "signature", full_set
    )


def _verify_tile(scheme: MinHash, tile: pa.RecordBatch, split: int) -> list[np.ndarray]:
    """Return verified edges between a tile's roots, skipping pairs that are already connected."""
    data, byte_offsets = ragged.to_bytes(tile["shingles"])
    vocabulary, codes = np.unique(data.view(np.uint64), return_inverse=True)
    starts = byte_offsets[:-1] // 8
    sizes = np.diff(byte_offsets) // 8
    signatures = signature_matrix(tile["signature"])
    roots, root_idx = np.unique(tile["root"].to_numpy(), return_inverse=True)
    labels = np.arange(len(roots))
    in_row = np.zeros(len(vocabulary), bool)
    for row in range(split):
        first = row + 1 if split == len(tile) else split
        others = first + np.flatnonzero(
            labels[root_idx[first:]] != labels[root_idx[row]]
        )
        others = others[scheme.may_link(signatures[row], signatures[others])]
        if len(others):
            row_codes = codes[starts[row] :][: sizes[row]]
            in_row[row_codes] = True
            other_codes = codes[ragged.expand_ranges(starts[others], sizes[others])]
            overlap = ragged.segment_sums(
                in_row[other_codes], ragged.lengths_to_offsets(sizes[others])
            )
            in_row[row_codes] = False
            matches = root_idx[
                others[scheme.links(overlap, sizes[row] + sizes[others] - overlap)]
            ]
            labels = merge_labels(labels, matches, np.full_like(matches, root_idx[row]))
    has_edge = np.bincount(labels)[labels] > 1
    return [roots[has_edge], roots[labels][has_edge]]


def _verify_edges(tiles: DataFrame, scheme: MinHash) -> DataFrame:
    projected = tiles.select(
        "family", "low", "high", "block", "root", "signature", "shingles"
    )
    return materialize(
        map_tiles(projected, ["family"], partial(_verify_tile, scheme), LINKS)
    )


def _load() -> Column:
    """Return an aggregate expression for the fractional number of blocks that members fill."""
    return F.sum(greatest("n_shingles", lit(MIN_MEMBER_SHINGLES))) / BLOCK_SHINGLES


def _assign_blocks(members: DataFrame) -> tuple[DataFrame, bool]:
    """Add each group's ``blocks`` count and ``hub``, and report whether any has multiple blocks.

    The hub is the member with the largest total bucket size: among edited copies, the original.
    """
    hub = max_by("node", "company").alias("hub")
    aggregates = [ceil(_load()).alias("blocks"), count("*").alias("rows"), hub]
    large_groups = materialize(
        members.groupBy("family").agg(*aggregates).filter("blocks > 1")
    )
    joined = lookup_join(
        members, large_groups.drop("rows"), ["family"], "left", sizes=large_groups
    )
    return joined.fillna(1, "blocks"), not large_groups.isEmpty()


def _filter_prefixes_by_overlap(prefixes: DataFrame, scheme: MinHash) -> DataFrame:
    """Keep prefixes whose ``shingle`` occurs in a set with enough ``overlap`` left on both sides.

    Each size class is summarised by its minimum set size and maximum overlap, so a much shorter
    copy with too little overlap does not loosen the bound for the other sets.
    """
    size = col("n_shingles")
    overlap = col("overlap")
    size_class = floor(SIZE_CLASSES * log2(size))
    classes = prefixes.groupBy("shingle", size_class).agg(
        count("*").alias("rows"),
        F.min(size).alias("least"),
        F.max(overlap).alias("most"),
    )
    class_bounds = expr("collect_list((least, most)) AS classes")
    stats = materialize(
        classes.groupBy("shingle").agg(F.sum("rows").alias("rows"), class_bounds)
    )

    def may_match(bounds: Column) -> Column:
        max_overlap = least(overlap, bounds["most"])
        return scheme.links(max_overlap, size + bounds["least"] - max_overlap)

    # Most rows have enough overlap to match a set of their own size, so they skip the shuffle.
    has_enough_overlap = scheme.links(overlap, 2 * size - overlap)
    borderline = lookup_join(
        prefixes.filter(~has_enough_overlap), stats, ["shingle"], sizes=stats
    )
    passed = borderline.filter(exists("classes", may_match)).select(*prefixes.columns)
    return prefixes.filter(has_enough_overlap).union(passed)


def _split_by_rare_shingles(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Split groups by prefix filtering, preserving all edges and dropping unmatchable members.

    Order shingles by document frequency and take the rarest one that two sets share. Their overlap
    is limited to the shingles from that position on, so those alone must be enough to match the
    smallest set containing that shingle (Xiao, Wang, Lin and Yu, 2008). A copy just below the
    similarity threshold fails this check at every shingle and is pruned before any tile is built.
    """
    explode_sql = "explode(transform(sequence(1, length(shingles), 8), at -> substr(shingles, at, 8)))"
    entries = members.selectExpr("node", "n_shingles", f"{explode_sql} AS shingle")
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("rows"),
        F.min("node").alias("b"),
        F.min("n_shingles").alias("smallest"),
    )
    shared = materialize(shingle_stats.filter("rows > 1"))
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("rows"), "shingle")
    )
    ranked = lookup_join(entries, shared, ["shingle"], sizes=shared).withColumn(
        "rank", rank
    )
    overlap = col("rank").cast("bigint")
    union_size = col("n_shingles") + greatest("smallest", overlap) - overlap
    prefixes = ranked.filter(scheme.links(overlap, union_size)).withColumn(
        "overlap", overlap
    )
    prefixes = materialize(
        prefixes.select("node", "b", "shingle", "n_shingles", "overlap")
    )
    filtered_prefixes = _filter_prefixes_by_overlap(prefixes, scheme)
    groups = connected_components(
        filtered_prefixes.selectExpr("node AS a", "b").distinct()
    )
    return members.drop("family").join(groups.toDF("node", "family"), "node")


def _verify_edges_within_blocks(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Verify edges within each block of a group, replicating its anchors to every block."""
    node_hash = xxhash64("node")
    n_blocks = col("blocks")
    is_anchor = (pmod(node_hash, ANCHOR_SHARE * n_blocks) == 0) | (
        col("node") == col("hub")
    )
    anchor_blocks = when(is_anchor, sequence(lit(0), n_blocks - 1))
    block = explode(anchor_blocks.otherwise(array(pmod(node_hash, n_blocks))))
    tiles = members.withColumn("block", block).selectExpr(
        "*", "block AS low", "block AS high"
    )
    return _verify_edges(tiles.withColumn("root", col("node")), scheme)


def _verify_remaining_edges(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Compare the members outside a group's largest component with the whole group."""
    loads = members.groupBy("family", "root").agg(_load().alias("load"))
    plans = loads.groupBy("family").agg(
        max_by("root", "load").alias("bulk"),
        ceil(F.max("load")).alias("bulk_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    joined = lookup_join(
        members, materialize(plans.filter("stray_blocks > 0")), ["family"]
    )
    return _verify_edges(replicate_to_tiles(joined, col("root") == col("bulk")), scheme)


def _find_verified_roots(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the component ``root`` of each ``node`` that has a verified edge."""
    assigned, has_large_groups = _assign_blocks(members)
    if not has_large_groups:
        return _verify_edges_within_blocks(assigned, scheme).toDF("node", "root")
    oversized = assigned.filter("blocks > 1").drop("blocks", "hub")
    subgroups, _ = _assign_blocks(
        materialize_with_cleanup(partial(_split_by_rare_shingles, oversized, scheme))
    )
    edges = _verify_edges_within_blocks(
        assigned.filter("blocks = 1").unionByName(subgroups), scheme
    )
    remaining = with_roots(subgroups.filter("blocks > 1"), connected_components(edges))
    return connected_components(edges.union(_verify_remaining_edges(remaining, scheme)))


def _resolve_component_ids(
    sketches: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return the ``component_id`` and ``rows`` count of each ``digest`` with a row to drop."""
    first = F.min(struct("doc_id", "text_hash", "n_shingles", "signature", "bands"))
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = eligible.groupBy("digest").agg(
        first.alias("first"), count("*").alias("rows")
    )
    node_id = monotonically_increasing_id().alias("node")
    nodes = materialize(distinct_sets.select(node_id, "digest", "rows", "first.*"))

    keyed_nodes = nodes.select("node", row_key(), "rows", "n_shingles", "signature")
    candidates = materialize_with_cleanup(
        lambda: keyed_nodes.join(_build_candidate_groups(nodes, scheme), "node")
    )
    members = materialize(_with_shingle_sets(candidates, texts, scheme))
    components = with_component_ids(
        nodes, _find_verified_roots(members, scheme), "doc_id"
    )
    duplicates = components.filter("rows > 1 OR component_id != doc_id")
    return duplicates.select("digest", "component_id", "rows")


def _assign_components(docs: DataFrame, scheme: MinHash) -> DataFrame:
    texts = docs.select("doc_id", "text")
    sketch = apply_text_kernel(scheme.sketch, SKETCH_SCHEMA)
    sketched = texts.withColumns({"text_hash": xxhash64("text"), "sketch": sketch})
    sketches = materialize(sketched.select("doc_id", "text_hash", "sketch.*"))
    lookup = materialize_with_cleanup(
        partial(_resolve_component_ids, sketches, texts, scheme)
    )
    joined = lookup_join(
        sketches.drop("signature", "bands"), lookup, ["digest"], "left", sizes=lookup
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    output_cols = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc_id")),
    }
    return joined.withColumns(output_cols).drop("digest", "rows")


def near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``scheme`` defines which texts match, and every match is verified on full shingle sets. A
    component's id is its smallest ``doc_id``, which is the document to keep.

    Texts are never truncated. Null texts, texts with no words and rows with a null id match nothing
    and are kept; a null id gets a null component. Each row is evaluated on its own text, so
    duplicate rows get identical results. Only ``doc_id`` and ``text`` are read, and empty input
    returns no rows.
    """
    return _assign_components(docs, scheme).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the full rows that ``near_duplicates`` keeps, deduplicated by id and text."""
    key_counts = (
        _assign_components(docs, scheme)
        .groupBy(row_key(), "kept")
        .agg(count("*").alias("rows"))
    )
    duplicate_keys = materialize(key_counts.filter("NOT kept OR rows > 1"))
    unique = drop_rows_by_key(docs, duplicate_keys)
    restore_keys = duplicate_keys.filter("kept")
    return (
        unique
        if restore_keys.isEmpty()
        else unique.union(join_one_row_per_key(docs, restore_keys).select("row.*"))
    )
