"""Intermediate results, written to a shared scratch directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.sources.filesystem import Folder

# Maps each DataFrame returned by ``materialize`` to its storage location.
_STEPS: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = WeakKeyDictionary()
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the tables and broadcasts that this module created inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _register_cleanup(action: Callable[[], None]) -> None:
    if scope := _SCOPE.get():
        scope.callback(action)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a local session gets a temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="sluicebox-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, schema: StructType | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files last until released or Spark exits.

    Unlike a checkpoint, the table has a known size, which determines whether it can be broadcast,
    and supports column pruning in downstream reads.
    """
    spark = df.sparkSession
    scratch_dir = Folder(spark, shared_folder(spark))
    subdir = f"step-{uuid4().hex}"
    path = scratch_dir.make(subdir, temporary=True)
    df.write.mode("append").parquet(path, compression=compression)
    materialized_df = spark.read.schema(schema or df.schema).parquet(path)
    _STEPS[materialized_df] = scratch_dir, subdir
    _register_cleanup(lambda: release(materialized_df))
    return materialized_df


def materialize_ids(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that consists mostly of IDs, using zstd compression.

    Once cardinality is too high for Parquet dictionary encoding, only entropy coding shrinks IDs.
    """
    return materialize(df, compression="zstd")


def materialize_with_cleanup(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute_fn`` and release its scratch tables and broadcasts."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute_fn())


def ensure_materialized(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return ``df`` if already materialized, else apply ``materialize_fn`` or ``materialize``."""
    return df if df in _STEPS else (materialize_fn or materialize)(df)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again.

    DataFrames that did not come from ``materialize`` are ignored.
    """
    for df in dfs:
        if df in _STEPS:
            scratch_dir, subdir = _STEPS.pop(df)
            scratch_dir.remove(subdir)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value for a lazy result. An enclosing ``scratch_scope`` destroys it on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _register_cleanup(broadcast_var.destroy)
    return broadcast_var


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows, inlined in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
