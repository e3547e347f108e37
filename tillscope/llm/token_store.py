"""Token id storage: fixed-size blocks, transposed into byte planes and compressed with zstandard.

The high bytes of token ids vary far less than the low bytes, so each plane is compressed as a
separate zstandard frame. A store is a directory of two Parquet tables, so it benefits from Spark's
atomic task commits on any file system:

- `chunks`: one row per block, with its `planes` and the document segments (`pieces`) it contains.
  Each task writes one partition (`part`) of the token stream; only its last block can be partial.
- `index`: one row per block, with its global `start` offset, size and file name. It is written
  last, so its presence marks the store as complete.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.errors import require_columns
from tillscope.llm.batches import (
    apply_batch_udf,
    cache_per_worker,
    configure_arrow_batch_size,
    iter_slices,
)
from tillscope.llm.documents import sanitize_text
from tillscope.llm.tokenizer_file import Encoder, TokenizerFile
from tillscope.sources.tables import require_path

# Readers return token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = """part int, part_start long, n_ids int, planes array<binary>,
    pieces array<struct<doc_id: long, doc_start: long, n_tokens: long, offset: int, length: int>>"""


def write_token_store(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    end_id: int,
    block_ids: int = 65_536,
    level: int = 3,
) -> None:
    """Tokenize each text, append the EOS token `end_id`, and write the ids to a new path.

    Documents are sorted by integer `doc_id` ascending, nulls last. Rows with duplicate ids are all
    stored, ordered by text hash. Null or empty text is stored as just the EOS token. Long texts
    span multiple blocks, empty input gives an empty store, and other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    if block_ids < 1:
        raise ValueError("A block must hold at least one id")
    # Break ties by input partition id so rows with the same id and text can spread across tasks.
    sorted_docs = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).orderBy(asc_nulls_last("doc_id"), xxhash64("text"), spark_partition_id())
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    configure_arrow_batch_size()
    encoder = cache_per_worker(tokenizer.encoder)
    encode = partial(
        _encode_partition, encoder, end_id, block_ids, level, to_arrow_schema(schema)
    )
    sorted_docs.mapInArrow(encode, schema).write.parquet(
        f"{path}/chunks", compression="none"
    )

    chunks = _read_chunks(docs.sparkSession, path)
    # One row per write task, so the unpartitioned window and the broadcast stay small.
    partition_sizes = chunks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    chunks.select("*", "_metadata.file_name").join(
        broadcast(partition_sizes.select("part", partition_offset.alias("shift"))),
        "part",
    ).select(
        (col("shift") + col("part_start")).alias("start"),
        "n_ids",
        array_min("pieces.doc_id").alias("first_doc_id"),
        array_max("pieces.doc_id").alias("last_doc_id"),
        "part",
        "part_start",
        "file_name",
    ).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index of a complete token store."""
    require_path(spark, f"{path}/index", "index of the token store")
    return spark.read.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset, `n_tokens` and `ids` (`TOKEN_ID_DTYPE` bytes).

    Only documents that cross a block boundary are shuffled, to reassemble their segments.
    """
    # One row per partition, so it is small enough to broadcast.
    partition_offsets = (
        read_index(spark, path).where("part_start = 0").select("part", "start")
    )
    segments = (
        _read_chunks(spark, path)
        .join(broadcast(partition_offsets), "part")
        .withColumn("block", _decompress_block_ids())
        .select("start", "part_start", "block", inline("pieces"))
        .select(
            "doc_id",
            (col("start") + col("doc_start")).alias("start"),
            "n_tokens",
            "length",
            "part_start",
            _slice_ids(col("block"), col("offset"), col("length")).alias("ids"),
        )
    )
    doc_cols = ["doc_id", "start", "n_tokens"]
    sorted_segments = sort_array(collect_list(struct("part_start", "ids")))["ids"]
    all_ids = aggregate(sorted_segments, lit(b""), lambda acc, ids: concat(acc, ids))
    reassembled = (
        segments.where("length < n_tokens").groupBy(*doc_cols).agg(all_ids.alias("ids"))
    )
    return (
        segments.where("length = n_tokens").select(*doc_cols, "ids").union(reassembled)
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at offsets [`start`, `stop`), as one (`start`, `ids`) row per block.

    Uses the index to decompress only the blocks that overlap the range.
    """
    blocks = read_index(spark, path).where(
        (col("start") < stop) & (col("start") + col("n_ids") > start)
    )
    min_partition, max_partition = blocks.agg(F.min("part"), F.max("part")).first()
    chunks = _read_chunks(spark, path).where(
        col("part").between(min_partition, max_partition)
    )
    read_start = greatest("start", lit(start))
    return chunks.join(blocks, ["part", "part_start"]).select(
        read_start.alias("start"),
        _slice_ids(
            _decompress_block_ids(),
            read_start - col("start"),
            least(stop - read_start, blocks["n_ids"]),
        ).alias("ids"),
    )


def compress_byte_planes(ids: np.ndarray, level: int) -> list[bytes]:
    """Compress ids into one checksummed frame per byte plane, least significant first.

    High-order planes that are all zero are omitted.
    """
    byte_width = max((int(ids.max()).bit_length() + 7) // 8, 1)
    planes = (
        ids.astype(TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    )
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes[:byte_width]]


def decompress_byte_planes(frames: list[bytes]) -> bytes:
    """Decompress frames from `compress_byte_planes` into the raw bytes of `TOKEN_ID_DTYPE` ids."""
    planes = [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    ids = np.zeros((len(planes[0]), TOKEN_ID_DTYPE.itemsize), np.uint8)
    for byte_index, plane in enumerate(planes):
        ids[:, byte_index] = plane
    return ids.tobytes()


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")


def _decompress_block_ids() -> Column:
    def decompress_batch(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [decompress_byte_planes(frames.as_py()) for frames in blocks], pa.binary()
        )

    return apply_batch_udf(lambda: decompress_batch, "binary", col("planes"))


def _slice_ids(block: Column, offset: Column, length: Column) -> Column:
    return substr(
        block, offset * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
    )


def _encode_partition(
    encoder: Callable[[], Encoder],
    end_id: int,
    block_ids: int,
    level: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    documents = _encode_documents(encoder(), end_id, batches)
    for i, (ids, segments) in enumerate(_pack_blocks(documents, block_ids)):
        chunk = (
            partition_id,
            i * block_ids,
            len(ids),
            compress_byte_planes(ids, level),
            segments,
        )
        yield pa.record_batch([[value] for value in chunk], schema=schema)


def _encode_documents(
    encode: Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids, offsets = encode(batch["text"][row_slice])
            with_eos = np.insert(ids, offsets[1:], end_id)
            starts = offsets + np.arange(len(offsets))
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(), np.split(with_eos, starts[1:-1])
            )


def _pack_blocks(
    documents: Iterable[tuple[int | None, np.ndarray]], block_size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Pack documents into blocks of `block_size` ids, yielding each with its segment metadata."""
    buffer = []
    segments = []
    n_buffered = 0
    doc_start = 0
    for doc_id, ids in documents:
        rest = ids
        while len(rest):
            segment = rest[: block_size - n_buffered]
            rest = rest[block_size - n_buffered :]
            buffer.append(segment)
            segments.append((doc_id, doc_start, len(ids), n_buffered, len(segment)))
            n_buffered += len(segment)
            if n_buffered == block_size:
                yield np.concatenate(buffer), segments
                buffer, segments, n_buffered = [], [], 0
        doc_start += len(ids)
    if buffer:
        yield np.concatenate(buffer), segments
