"""Parquet outputs with atomic commits, so that jobs can be stopped, retried and rerun.

Every commit writes its tables to a new directory, ``<commit number>/batch-<id>-<attempt>``, and
then adds an empty marker file. Readers ignore directories without the marker, so they see the old
tables or the new ones, never a mixture. Committing never renames or overwrites files, which makes
it safe on object stores. A store supports one writer at a time. The number of listings needed to
open it and read a table is logarithmic in the number of commits.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sluicebox.session import estimate_size_bytes, run_concurrently, override_conf
from sluicebox.sources.filesystem import Folder
from sluicebox.sources.scratch import materialize, new_scratch_path, scratch_scope

MARKER = "_COMMITTED"
EARLIER = ".earlier"
# A long-running writer removes its own superseded files once they are this many commits old.
KEPT_COMMITS = 32
# Target size of each bucket directory, independent of the table size.
BUCKET_BYTES = 8 << 20
# A task that writes to at most this many buckets uses concurrent writers and skips the sort.
OPEN_BUCKETS = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Staging bucket for pending rows; it is deleted before the commit is published.
WAITING_BUCKET = -1

Transform = Callable[[DataFrame], DataFrame]
# A commit number and the name of a directory in that commit.
Part = tuple[int, str]


@dataclass(frozen=True)
class Table:
    """A table that each commit replaces."""

    name: str
    schema: str

    def parts(self, commit: int) -> list[Part]:
        """Return the parts that make up the table as of ``commit``."""
        return [(commit, self.name)] if commit else []

    def combine(self, df: DataFrame) -> DataFrame:
        """Combine the rows of several parts into the table's contents."""
        return df


def _get_live_commits(commit: int, fan_in: int) -> list[int]:
    """Return the commits that have not been compacted into a later one.

    Compaction is tiered: every ``fan_in``-th commit compacts the commits since the previous
    compaction, every ``fan_in``-th compaction does the same one tier up, and so on. This keeps
    both write and read amplification logarithmic.
    """
    live_commits, span = [], 1
    while commit:
        while commit % (span * fan_in) == 0:
            span *= fan_in
        live_commits.append(commit)
        commit -= span
    return live_commits[::-1]


@dataclass(frozen=True)
class AppendTable(Table):
    """An append-only table. A commit stores compacted rows in a directory next to its new rows."""

    fan_in: int = 32

    def parts(self, commit: int) -> list[Part]:
        appended = [
            (number, self.name) for number in _get_live_commits(commit, self.fan_in)
        ]
        return [
            (n, f"{name}{EARLIER}") for n, name in appended if n % self.fan_in == 0
        ] + appended


@dataclass(frozen=True)
class MergeTable(Table):
    """A table into which each commit merges rows by key, using the aggregation ``merge``.

    Files are sorted by the column ``sorted_by`` to enable data skipping. With ``bucketed_by``,
    each part is hash-partitioned on those columns into directories of bounded size. A key lookup
    then opens one directory per key and part, regardless of table size. ``aligned`` buckets match
    Spark's hash partitioning on those columns: when the partition count is a power of two, each
    partition has rows for only a few buckets.
    """

    merge: Transform
    sorted_by: str | None = None
    bucketed_by: tuple[str, ...] = ()
    fan_in: int = 2
    aligned: bool = False
    compression: str | None = None

    def parts(self, commit: int) -> list[Part]:
        return [
            (number, self.name) for number in _get_live_commits(commit, self.fan_in)
        ]

    def combine(self, df: DataFrame) -> DataFrame:
        return self.merge(df)

    def bucket(self, bits: int) -> Column:
        """Return the bucket id expression for a part with ``2**bits`` buckets."""
        if self.aligned:
            return pmod(F.hash(*self.bucketed_by), lit(1 << bits))
        return shiftrightunsigned(xxhash64(*self.bucketed_by), 64 - bits)

    def enclosing(self, bucket: int, max_bits: int, bits: int) -> int:
        """Map a ``bucket`` id of ``max_bits`` bits to its bucket in a part with fewer ``bits``."""
        return bucket % (1 << bits) if self.aligned else bucket >> (max_bits - bits)

    def write_part(
        self, df: DataFrame, size: int, path: str, placed: bool = False
    ) -> None:
        """Write the merged ``df`` as one part; ``size`` is an approximate upper bound in bytes."""
        bits = (size // BUCKET_BYTES).bit_length() if self.bucketed_by else 0
        partition_cols = (
            {"_bits": lit(bits), "_bucket": self.bucket(bits)} if bits else {}
        )
        options = {
            "partitionBy": list(partition_cols) or None,
            "compression": self.compression,
        }
        if placed:
            with override_conf(df.sparkSession, OPEN_FILES_SETTING, OPEN_BUCKETS):
                df.withColumns(partition_cols).write.mode("append").parquet(
                    path, **options
                )
            return
        if partition_cols:
            df = df.withColumns(partition_cols).hint("rebalance", "_bucket")
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, self.sorted_by)
        df.write.parquet(path, **options)


def keep_latest_by_key(keys: Sequence[str], order_col: str) -> Transform:
    """Return a merge function that keeps the row with the highest ``order_col`` for each key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.drop(*keys).columns), order_col).alias("latest")
        return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")

    return deduplicate


class Store:
    """A versioned store for the tables of one job. Each commit must write all of them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self._folders: dict[int, str] = {}
        self._draft: str | None = None
        self._written: dict[Table, set[Part]] = {}
        # Commit numbers are contiguous, so exponential search finds the latest one.
        upper_bound = 1
        while self._folder(upper_bound):
            upper_bound *= 2
        versions = range(1, upper_bound)
        self._version = bisect_left(
            versions, True, upper_bound // 2, key=lambda n: not self._folder(n)
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._version

    @property
    def last_batch(self) -> int | None:
        """The batch id of the latest commit, or ``None`` if there are no commits."""
        return int(self._folder(self.version).split("-")[1]) if self.version else None

    def annex(self, name: str) -> "Store":
        """Return a sub-store for additions to this version; later commits do not inherit it."""
        return Store(self.spark, f"{self._root.path}/{name}-{self.version}")

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read the committed contents of ``table``, which is empty before the first commit.

        If ``keys`` is given, rows are filtered to those keys before parts are merged.
        """
        parts = table.parts(self.version)
        bucketed_by = set(getattr(table, "bucketed_by", ()))
        if keys is not None and bucketed_by and bucketed_by <= set(keys.columns):
            df = self._load(table.schema, self._buckets(table, parts, keys))
        else:
            df = self._scan(table.schema, parts)
        if keys is not None:
            df = df.join(keys.distinct(), keys.columns, "left_semi")
        return table.combine(df) if len(parts) > 1 else df

    def last_part(self, table: Table) -> DataFrame:
        """Read the rows that the latest commit wrote to ``table``."""
        return self._scan(table.schema, table.parts(self.version)[-1:])

    @contextmanager
    def commit(self, batch_id: int = 0) -> Iterator[None]:
        """Atomically commit the writes made inside the block, or none of them if it fails."""
        next_version = self.version + 1
        self._draft = commit_dir = f"{next_version:010d}/batch-{batch_id}-{uuid4().hex}"
        self._root.make(commit_dir)
        try:
            yield
        finally:
            self._draft = None
        if self._folder(next_version):
            raise RuntimeError(
                f"another job has written to {self._root.path} in the meantime"
            )
        previous_tables = (
            self._tables(self._folder(self.version)) if self.version else set()
        )
        if missing := previous_tables - self._tables(commit_dir):
            raise RuntimeError(
                f"a commit to {self._root.path} must also write {sorted(missing)}"
            )
        self._root.touch(f"{commit_dir}/{MARKER}")
        self._folders[next_version], self._version = commit_dir, next_version
        self._discard_superseded()

    def write(
        self, table: Table, df: DataFrame, premerged: bool = False, placed: bool = False
    ) -> DataFrame:
        """Replace, append to or merge into ``table`` in the open commit; return the part written.

        Set ``premerged`` if ``df`` is read from stored tables and has unique keys. It is then
        neither materialized for a size estimate nor merged by key. Also set ``placed`` to skip the
        shuffle if its files were written from partitions aligned with the table's buckets. Both
        flags are ignored when the commit compacts earlier parts.
        """
        if self._draft is None:
            raise RuntimeError("write() needs an open commit()")
        old_parts = set(table.parts(self.version))
        new_parts = set(table.parts(self.version + 1))
        schema = StructType.fromDDL(table.schema)
        to_compact = sorted(old_parts - new_parts)
        df = df.to(schema)
        path = f"{self._root.path}/{self._draft}/{table.name}"
        if isinstance(table, MergeTable) and premerged and not to_compact:
            table.write_part(df, estimate_size_bytes(df), path, placed)
        elif isinstance(table, MergeTable):
            self._merge(table, self._scan(table.schema, to_compact), df, path)
        else:
            if isinstance(table, AppendTable) and to_compact:
                self._scan(table.schema, to_compact).hint("rebalance").write.parquet(
                    path + EARLIER
                )
            df.write.parquet(path)
        self._written.setdefault(table, set()).update(new_parts - old_parts)
        return self._load(table.schema, [path])

    def fill(
        self,
        table: MergeTable,
        df: DataFrame,
        size: int,
        is_pending: Column,
        finalize: Transform,
    ) -> DataFrame:
        """Bulk-load a sorted, aligned ``table`` in the first commit.

        ``df`` must have unique keys, take at most about ``size`` bytes and be partitioned by the
        table's bucket columns. It is computed once and written without a copy or a shuffle. Only
        rows matching ``is_pending`` are read back and replaced with the output of ``finalize``.
        """
        if self._draft is None or self.version:
            raise RuntimeError("fill() needs the first commit() to be open")
        schema = StructType.fromDDL(table.schema)
        size = max(size, BUCKET_BYTES)
        bits = (size // BUCKET_BYTES).bit_length()
        commit_path = f"{self._root.path}/{self._draft}"
        buckets_dir = f"{table.name}/_bits={bits}"
        path = f"{commit_path}/{table.name}"
        bucket = when(is_pending, WAITING_BUCKET).otherwise(table.bucket(bits))
        sorted_df = df.to(schema).sortWithinPartitions(bucket, table.sorted_by)
        writer = sorted_df.withColumn("_bucket", bucket).write.partitionBy("_bucket")
        writer.parquet(f"{commit_path}/{buckets_dir}", compression=table.compression)

        pending_dir = f"{buckets_dir}/_bucket={WAITING_BUCKET}"
        finalized = finalize(
            self._load(table.schema, self._root.glob(f"{self._draft}/{pending_dir}"))
        )
        table.write_part(finalized.to(schema), size, path, placed=True)
        self._root.discard(self._draft, pending_dir)
        self._written[table] = set(table.parts(1))
        return self._load(table.schema, [path])

    def write_all(self, changes: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Run several independent writes concurrently."""
        written = run_concurrently(
            self.spark, lambda change: self.write(*change), changes.items()
        )
        return dict(zip(changes, written))

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Commit a change to a single table and return its new contents."""
        with self.commit():
            self.write(table, df)
        return self.read(table)

    def _folder(self, commit: int) -> str | None:
        """Return the directory of a commit, or ``None`` if it has not been published."""
        if commit not in self._folders:
            markers = self._root.glob(f"{commit:010d}/*/{MARKER}")
            if len(markers) > 1:
                raise RuntimeError(f"{self._root.path} was written by two jobs at once")
            self._folders.update(
                (commit, "/".join(marker.split("/")[-3:-1])) for marker in markers
            )
        return self._folders.get(commit)

    def _tables(self, commit_dir: str) -> set[str]:
        names = (path.rpartition("/")[2] for path in self._root.glob(f"{commit_dir}/*"))
        return {name.removesuffix(EARLIER) for name in names} - {MARKER}

    def _location(self, part: Part) -> str:
        commit, name = part
        if not self._folder(commit):
            raise RuntimeError(f"{self._root.path} has missing commits")
        return f"{self._folder(commit)}/{name}"

    def _load(self, schema: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).select().to(StructType.fromDDL(schema)).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _scan(self, schema: str, parts: list[Part]) -> DataFrame:
        return self._load(
            schema, [f"{self._root.path}/{self._location(part)}" for part in parts]
        )

    def _buckets(
        self, table: MergeTable, parts: list[Part], keys: DataFrame
    ) -> list[str]:
        """Return the directories that may contain ``keys``. A small part is a single directory."""
        paths, bits_by_path = [], {}
        for location in map(self._location, parts):
            bucket_roots = self._root.glob(f"{location}/_bits=*")
            bits_by_path |= {
                path: int(path.rpartition("=")[2]) for path in bucket_roots
            }
            paths += [] if bucket_roots else [f"{self._root.path}/{location}"]
        if bits_by_path:
            max_bits = max(bits_by_path.values())
            buckets = (
                keys.select(table.bucket(max_bits)).distinct().toArrow()[0].to_pylist()
            )
            for path, bits in bits_by_path.items():
                folder = Folder(self.spark, path)
                names = {
                    f"_bucket={table.enclosing(bucket, max_bits, bits)}"
                    for bucket in buckets
                }
                # When most buckets match, one listing is cheaper than an existence check for each.
                bucket_paths = (
                    f"{path}/{name}" for name in sorted(names) if folder.has(name)
                )
                paths += [path] if 4 * len(names) > 3 * 2**bits else bucket_paths
        return paths

    def _merge(
        self, table: MergeTable, existing: DataFrame, df: DataFrame, path: str
    ) -> None:
        with scratch_scope():
            # The bucket count depends on the size, which is only known for materialized data.
            if table.bucketed_by and estimate_size_bytes(df) > BUCKET_BYTES:
                df = materialize(df)
            merged = table.combine(existing.union(df)).to(
                StructType.fromDDL(table.schema)
            )
            table.write_part(
                merged, estimate_size_bytes(existing) + estimate_size_bytes(df), path
            )

    def _discard_superseded(self) -> None:
        cutoff = max(self.version - KEPT_COMMITS, 0)
        for table, parts in self._written.items():
            superseded = {part for part in parts if part[0] < cutoff} - set(
                table.parts(cutoff)
            )
            for commit, name in superseded:
                self._root.discard(self._folder(commit), name)
            parts -= superseded


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, label))
