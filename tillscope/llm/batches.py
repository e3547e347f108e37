"""Vectorized text processing within a task, using size-bounded Arrow and NumPy arrays.

Per-text lists are stored as one flat array plus `offsets`: the values of text `i` are
`values[offsets[i] : offsets[i + 1]]`.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

# Working memory is a multiple of this size. A larger text gets its own slice and is never split.
_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_MEMO_BYTES = 64 << 20
_MEMO_BYTES_PER_ENTRY = 130
_MEMO_LIFETIME = 8
_WORDS_PER_CALL = 512


def apply_batch_udf(
    kernel_factory: Callable[[], Callable], return_type: str, *cols: Column
) -> Column:
    """Apply a lazily initialized kernel to slices of `cols` as an Arrow UDF."""
    configure_arrow_batch_size()
    get_kernel = cache_per_worker(kernel_factory)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = get_kernel()
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield kernel(*batch[row_slice].flatten())

    aliased_cols = [col.alias(f"argument_{index}") for index, col in enumerate(cols)]
    return arrow_udf(run, return_type)(struct(*aliased_cols))


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark keeps several off-heap copies of each batch, and its default is tuned for short rows.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def cache_per_worker(factory: Callable[[], Callable]) -> Callable[[], Callable]:
    """Return a getter that caches the result of `factory` in each Python worker.

    This lets consecutive tasks reuse a tokenizer, its tables and its cache. The result is stored in
    the worker's copy of an empty broadcast, which Spark releases when the worker starts other work.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> Callable:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def iter_slices(values: pa.Array, factor: int = 1) -> Iterator[slice]:
    """Yield row slices of a string or list array, targeting `factor * _SLICE_BYTES` bytes each."""
    if pa.types.is_list(values.type):
        item_bytes = values.values.nbytes // max(len(values.values), 1)
        row_bytes = values.value_lengths().fill_null(0).to_numpy() * np.int64(
            item_bytes
        )
    else:
        row_bytes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(row_bytes)
    start = 0
    while start < len(values):
        limit = (
            np.searchsorted(offsets, offsets[start] + factor * _SLICE_BYTES, "right")
            - 1
        )
        stop = max(int(limit), start + 1)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + lengths[i])` for every `i`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build a `large_string` or `large_binary` array. This is the inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before each byte of `data[1:]` for which `split_mask` is true."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries, pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def with_prefix(texts: pa.Array, prefix: str) -> pa.Array:
    """Prepend `prefix` to every non-empty text."""
    prefixed = pc.binary_replace_slice(texts, 0, 0, prefix)
    return pc.if_else(pc.greater(pc.binary_length(texts), 0), prefixed, texts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace (space and codes 9 to 13), returning words and offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    counts = np.zeros(len(texts), np.int64)
    words = pc.ascii_split_whitespace(trimmed.filter(has_words))
    counts[has_words] = words.value_lengths().to_numpy()
    return words.flatten(), lengths_to_offsets(counts)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram of `width` word hashes. Texts with fewer words produce no n-grams."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    combined = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for shift in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + len(combined)]
    return mix_hashes(combined[ranges(offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )


class WordCache:
    """Size-bounded cache for an expensive word encoder.

    `encode` maps a list of words to one numeric sequence per word, and `typecode` is the `array`
    module type code of the values. Once the cache is full, uncached words are encoded once per
    call; frequent words are already cached by then. The cache is cleared after many further misses,
    in case the input language has changed.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[Sequence[int]]], typecode: str
    ):
        self._encode, self._typecode = encode, typecode
        self._known: dict[str, bytes] = {}
        self._room = _MEMO_BYTES

    def __call__(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode `words` in order, returning the flattened values and per-text offsets."""
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, distinct)), pa.large_binary())
        misses = np.flatnonzero(cached.is_null())
        positions = np.arange(len(distinct))
        positions[misses] = len(distinct) + np.arange(len(misses))
        packed = pa.concat_arrays([cached, self._learn(distinct[misses].tolist())])
        data, byte_offsets = byte_view(
            packed.take(positions[dict_array.indices.to_numpy()])
        )
        values = data.view(self._typecode)
        return values, byte_offsets[offsets] // values.itemsize

    def _learn(self, words: list[str]) -> pa.Array:
        packed = [
            array(self._typecode, values).tobytes()
            for start in range(0, len(words), _WORDS_PER_CALL)
            for values in self._encode(words[start : start + _WORDS_PER_CALL])
        ]
        self._room -= _MEMO_BYTES_PER_ENTRY * len(words) + sum(map(len, words + packed))
        if self._room >= 0:
            self._known.update(zip(words, packed, strict=True))
        elif self._room < -_MEMO_LIFETIME * _MEMO_BYTES:
            self._known, self._room = {}, _MEMO_BYTES
        return pa.array(packed, pa.large_binary())
