"""Read and write a corpus as flat files of token ids that a training job can memory-map.

Each partition stores a range of document ids in three little-endian files:

- ``NAME.tokens``: token ids, as uint16 if the whole vocabulary fits and uint32 otherwise;
- ``NAME.offsets``: each document's start within the partition, then the final end, as uint64;
- ``NAME.docs``: each document's int64 id, followed by a byte that is 1 if the id is null.

The ``manifest`` Parquet table lists each partition with its ``base``, the total token count of all
preceding partitions. It is written last, and each task attempt uses a unique file name, so files
orphaned by a lost executor are never read. Tasks access the directory through PyArrow filesystems.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from sluicebox.llm import ragged
from sluicebox.llm.encoder import TokenEncoder
from sluicebox.llm.kernels import broadcast_model, clean_text, text_slices
from sluicebox.operators.ordering import with_running_totals
from sluicebox.session import get_shuffle_partitions
from sluicebox.sources.filesystem import Folder
from sluicebox.sources.scratch import materialize

PARTS = "part bigint, name string, id_bytes bigint, documents bigint, tokens bigint"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
# Chunk sizes: bytes of text per encode call, and token ids per read.
ENCODED_BYTES = 4 << 20
READ_TOKENS = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(uri)
    return (
        LocalFileSystem(use_mmap=True) if isinstance(fs, LocalFileSystem) else fs
    ), path


def _write_part(
    uri: str,
    encoder: Broadcast,
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        docs[rows]
        for docs in batches
        for rows in text_slices(docs["text"], ENCODED_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, directory = _resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06}-{uuid4().hex}"
    num_docs = 0
    num_tokens = 0
    with (
        fs.open_output_stream(f"{directory}/{name}.tokens") as token_file,
        fs.open_output_stream(f"{directory}/{name}.offsets") as offset_file,
        fs.open_output_stream(f"{directory}/{name}.docs") as document_file,
    ):
        offset_file.write(bytes(8))
        for docs in chain([first_chunk], chunks):
            token_ids, offsets = encoder.value.encode(docs["text"])
            end_offsets = num_tokens + np.cumsum(np.diff(offsets) + 1)
            doc_keys = [docs["doc_id"].fill_null(0), docs["doc_id"].is_null()]
            token_file.write(
                np.insert(token_ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            )
            offset_file.write(end_offsets.astype("<u8"))
            document_file.write(np.rec.fromarrays(doc_keys, DOCUMENT).tobytes())
            num_docs, num_tokens = num_docs + len(docs), int(end_offsets[-1])
    manifest_row = dict(
        part=partition_id,
        name=name,
        id_bytes=id_bytes,
        documents=num_docs,
        tokens=num_tokens,
    )
    yield pa.RecordBatch.from_pylist([manifest_row])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids ordered by ``doc_id``.

    ``path`` must not already exist. Texts are never truncated, and a null or empty text produces
    only ``end_id``. Every row is written: null ids sort first, and rows with the same id are ordered
    by text hash. Empty input produces a corpus with no part files.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError(f"{end_id} is not an unsigned 32-bit id")
    spark = docs.sparkSession
    tokenizer_config = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(end_id, TokenEncoder(tokenizer_config).largest_id())
    parent, _, name = path.rstrip("/").rpartition("/")
    uri = Folder(spark, Folder(spark, parent or ".").make(name)).uri
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast_model(spark, TokenEncoder(tokenizer_config))

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_part, uri, encoder, end_id, 2 if max_token_id < 2**16 else 4
    )
    parts = materialize(
        sorted_texts.withColumn("text", clean_text()).mapInArrow(write_partition, PARTS)
    )
    manifest = with_running_totals(parts, ["part"], {"base": col("tokens")})
    manifest.withColumn("base", expr("base - tokens")).write.parquet(f"{path}/manifest")


def _read_array(
    file: pa.NativeFile, kind: np.dtype | str, start: int, end: int
) -> np.ndarray:
    itemsize = np.dtype(kind).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer((end - start) * itemsize), kind)


def _read_part(uri: str, part: dict) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_filesystem(uri)
    stem = f"{directory}/{part['name']}"
    num_docs = part["documents"]
    with (
        fs.open_input_file(f"{stem}.tokens") as token_file,
        fs.open_input_file(f"{stem}.offsets") as offset_file,
        fs.open_input_file(f"{stem}.docs") as document_file,
    ):
        offsets = _read_array(offset_file, "<i8", 0, num_docs + 1)
        chunk_starts = np.searchsorted(
            offsets, np.arange(0, part["tokens"], READ_TOKENS)
        )
        for start, end in pairwise(np.union1d(chunk_starts, [num_docs]).tolist()):
            doc_keys = _read_array(document_file, DOCUMENT, start, end)
            bounds = offsets[start : end + 1]
            token_ids = _read_array(
                token_file, f"<u{part['id_bytes']}", bounds[0], bounds[-1]
            )
            columns = {
                "doc_id": pa.array(
                    doc_keys["doc_id"].copy(), mask=doc_keys["is_null"].copy()
                ),
                "start": part["base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ragged.to_binaries(
                    token_ids.astype("<u4"), bounds - bounds[0]
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed little-endian uint32 token ids, including the end token.
    """
    uri = Folder(spark, path).uri

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(uri, part)

    manifest = spark.read.schema(f"{PARTS}, base bigint").parquet(f"{path}/manifest")
    partitioned = manifest.repartitionById(
        get_shuffle_partitions(spark), col("part").cast("int")
    )
    return partitioned.mapInArrow(
        read_parts, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
