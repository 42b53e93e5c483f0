"""Helpers for running NumPy kernels over a text column in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Lower Spark's default 64 MiB Arrow batch limit, as each task holds several copies off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Small enough for a kernel's working arrays to roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 128


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need the package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def with_small_batches(job: Callable) -> Callable:
    """Decorate ``job(spark, ...)`` to lower the session's Arrow batch size unless already set."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


def group_batches_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches, yielding each group as soon as it reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def clean_text(text_col: str = "text") -> Column:
    """Prepare text for kernels: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each. A single text is never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
        // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def _to_struct_array(columns: Sequence, struct_type: pa.StructType) -> pa.Array:
    arrays = [
        pa.array(column, field.type) for column, field in zip(columns, struct_type)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def apply_column_kernel(
    kernel: Callable[..., Sequence], schema_ddl: str, *columns: Column | str
) -> Column:
    """Build a ``schema_ddl`` struct per row; ``kernel`` maps the columns to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    struct_type = to_arrow_type(schema)

    def run(*arrays: pa.Array) -> pa.Array:
        return _to_struct_array(kernel(*arrays), struct_type)

    return arrow_udf(run, schema)(*columns)


def apply_text_kernel(
    kernel: Callable[[pa.Array], Sequence], schema_ddl: str, text_col: str = "text"
) -> Column:
    """Build a ``schema_ddl`` struct per text; ``kernel`` maps texts to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    struct_type = to_arrow_type(schema)

    def run(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_struct_array(kernel(texts[rows]), struct_type)
            for rows in text_slices(texts)
        ]
        return pa.chunked_array(chunks, struct_type).combine_chunks()

    return arrow_udf(run, schema)(clean_text(text_col))
