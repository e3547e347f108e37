"""Per-text counts used by the quality rules, computed over batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.batches import (
    byte_view,
    lengths_to_offsets,
    parent_indices,
    ranges,
    split_words,
)

Counts = dict[str, np.ndarray]
Measure = Callable[[pa.Array], Counts]

# The characters that count as symbols.
SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3


def words(texts: pa.Array) -> Counts:
    """Count words and their total length in code points."""
    flat_words, offsets = split_words(texts)
    lengths = pc.utf8_length(flat_words).to_numpy()
    return {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(lengths_to_offsets(lengths)[offsets]),
    }


def symbols(texts: pa.Array) -> Counts:
    """Count occurrences of the characters in `SYMBOLS`."""
    data, offsets = byte_view(texts)
    is_symbol = np.logical_or.reduce([data == byte for byte in SYMBOLS.encode()])
    return {"n_symbols": _count_flags_per_text(is_symbol, offsets)}


def capitals(texts: pa.Array) -> Counts:
    """Count all-uppercase words that contain at least one cased letter."""
    flat_words, offsets = split_words(texts)
    is_upper = pc.utf8_is_upper(flat_words).to_numpy(zero_copy_only=False)
    return {"n_capital_words": _count_flags_per_text(is_upper, offsets)}


def lines(texts: pa.Array) -> Counts:
    """Count non-blank lines and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        non_blank = [line for line in text.split(b"\n") if line.strip()]
        counts[:, row] = len(non_blank), len(non_blank) - len(set(non_blank))
    return {"n_lines": counts[0], "n_dup_lines": counts[1]}


def repeats(texts: pa.Array) -> Counts:
    """Count words covered by trigrams that occur more than once in the same text."""
    flat_words, offsets = split_words(texts)
    encoded = flat_words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    n_windows = np.maximum(np.diff(offsets) - _WINDOW_WORDS + 1, 0)
    starts = ranges(offsets[:-1], n_windows)

    # Pack each trigram's text index and word ids into one integer for a collision-free key.
    keys = parent_indices(lengths_to_offsets(n_windows))
    key_bound = len(texts)
    for shift in range(_WINDOW_WORDS):
        if key_bound * vocab_size >= 2**63:
            keys, key_bound = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * vocab_size + word_ids[starts + shift]
        key_bound = key_bound * vocab_size

    order = np.argsort(keys)
    dup_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    dup_starts = starts[order[np.concatenate([dup_indices, dup_indices + 1])]]
    is_repeated = np.zeros(len(word_ids), bool)
    for shift in range(_WINDOW_WORDS):
        is_repeated[dup_starts + shift] = True
    return {"n_repeat_words": _count_flags_per_text(is_repeated, offsets)}


MEASURE_BY_COLUMN: dict[str, Measure] = {
    "n_words": words,
    "word_chars": words,
    "n_symbols": symbols,
    "n_capital_words": capitals,
    "n_lines": lines,
    "n_dup_lines": lines,
    "n_repeat_words": repeats,
}


def _count_flags_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
