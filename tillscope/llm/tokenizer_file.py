"""Load a pretrained tokenizer file once and ship it to executors with the tasks that use it."""

import hashlib
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillscope.llm.batches import WordCache, byte_view, split_texts, with_prefix

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_FILE_BYTES = 64 << 20
# Detects normalisation: every SentencePiece normalisation option modifies this string.
_NORMALISATION_PROBE = " A ﬁ  \n\t "
_LATIN_WORD = " ?[A-Za-zÀ-ÖØ-öø-ɏ]*"
# Byte-level vocabularies map these bytes to U+0100 onwards, and all others to Latin-1 characters.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a `tokenizers` .json file or a `sentencepiece` .model file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a local file, resolving relative names in `directory` (default `$TOKENIZER_DIR`)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 hash of the library name, library version and file content."""
        version_header = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(version_header.encode() + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Return a function that encodes texts into token ids and their offsets.

        No special tokens, padding or truncation are applied. Texts are split at boundaries that no
        token can span, and each distinct chunk is encoded once. This produces the same ids as
        calling the library directly, several times faster.
        """
        load = (
            _load_json_tokenizer
            if self.library == "tokenizers"
            else _load_sentencepiece_model
        )
        encode, split = load(self.content)
        cache = WordCache(encode, "I")
        return lambda texts: cache(*split(texts))


def build_byte_adjacency(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that can be adjacent within a token or character."""
    spannable = np.zeros((256, 256), bool)
    spannable[:, 0x80:0xC0] = True
    for pair in {pair for token in tokens for pair in pairwise(token)}:
        spannable[pair] = True
    return spannable


def _load_json_tokenizer(content: bytes) -> tuple[Callable, Callable]:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_word = re.compile(_LATIN_WORD).fullmatch
    tokenize = tokenizer.model.tokenize
    can_split_words = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(is_word(token.content) for token in added_tokens)
    )

    def encode(text: str) -> list[int]:
        if can_split_words and is_word(text):
            # Fast path: the text is a single pre-token, so skip all stages before the model.
            symbols = text.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            return [token.id for token in tokenize(symbols)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    spannable = build_byte_adjacency(token.content.encode() for token in added_tokens)
    return partial(map, encode), (
        partial(_split_byte_level, spannable) if can_split_words else _no_split
    )


def _load_sentencepiece_model(content: bytes) -> tuple[Callable, Callable]:
    model = SentencePieceProcessor(model_proto=content)
    encode = partial(model.encode, num_threads=1)
    pieces = model.id_to_piece(list(range(len(model))))
    expected_probe = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARKER)
    prefix_ids = encode("\n")
    if model.normalize(_NORMALISATION_PROBE) != expected_probe or not model.is_byte(
        prefix_ids[-1]
    ):
        return encode, _no_split
    spannable = build_byte_adjacency(
        piece.replace(SPACE_MARKER, " ").encode() for piece in pieces
    )

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        # SentencePiece prepends a space to its input. A newline, which no piece contains, keeps
        # that space from merging with the chunk, so the prefix ids can be stripped.
        return [
            ids[len(prefix_ids) :] for ids in encode([f"\n{chunk}" for chunk in chunks])
        ]

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = byte_view(
            with_prefix(pc.replace_substring(texts, SPACE_MARKER, " "), " ")
        )
        return split_texts(data, offsets, ~spannable[data[:-1], data[1:]])

    return encode_chunks, split


def _no_split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts, np.arange(len(texts) + 1)


def _split_byte_level(
    spannable: np.ndarray, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level pre-token boundaries.

    Splits occur between a word and following whitespace, after a single newline between two words,
    and between an ASCII letter and a visible ASCII non-letter. Only ASCII and U+00C0 to U+07FF are
    recognised. A missed boundary affects performance but not correctness.
    """
    data, offsets = byte_view(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_newline = data == 0x0A
    can_end_word = is_visible.copy()
    can_end_word[1:] |= is_two_byte_lead[:-1]
    split_mask = can_end_word[:-1] & (is_newline | (data == 0x20))[1:]
    split_mask[1:] |= (
        can_end_word[:-2] & is_newline[1:-1] & (is_visible | is_two_byte_lead)[2:]
    )
    split_mask |= is_letter[:-1] & (is_visible & ~is_letter)[1:]
    split_indices = np.flatnonzero(split_mask)
    split_mask[split_indices] = ~spannable[data[split_indices], data[split_indices + 1]]
    return split_texts(data, offsets, split_mask)
