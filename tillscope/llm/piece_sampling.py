"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018).

The possible segmentations of a text form a lattice. Forward filtering sums the path weights up to
each position, and backward sampling then draws a path in exact proportion to its weight. The
lattice splits into independent chunks wherever no piece can span two adjacent bytes, so the forward
pass runs once per distinct chunk, while each occurrence is sampled independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tillscope.errors import require_columns
from tillscope.llm.batches import (
    to_list_array,
    apply_batch_udf,
    byte_view,
    split_texts,
    from_bytes,
    lengths_to_offsets,
    ranges,
    mix_hashes,
    iter_slices,
    with_prefix,
)
from tillscope.llm.documents import sanitize_text, with_struct_fields
from tillscope.llm.tokenizer_file import (
    SPACE_MARKER,
    TokenizerFile,
    build_byte_adjacency,
)

# Probabilities are summed as fixed-point integers of this many bits, so sums are batch-independent.
_RANDOM_BITS = 32


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The byte sequence and log-probability of each piece in a SentencePiece model."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    prefix: str

    @classmethod
    def of(cls, tokenizer: TokenizerFile) -> "Vocabulary":
        """Load a model's vocabulary. Byte fallback is required so that any text can be encoded.

        A unigram model stores log-probabilities. A BPE model stores only its merge order, from
        which they are derived by Zipf's law: the n-th piece is 1/n as probable as the first.
        """
        if tokenizer.library != "sentencepiece":
            raise ValueError("Sampling pieces needs a SentencePiece model")
        model = SentencePieceProcessor(model_proto=tokenizer.content)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in byte_ids:
            raise ValueError("Lossless encoding needs a model with byte fallback")
        ids = list(range(len(model)))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_mask = ~np.any([check(ids) for check in special_checks], axis=0)
        piece_bytes = [
            piece.replace(SPACE_MARKER, " ").encode() if is_normal else b""
            for piece, is_normal in zip(
                model.id_to_piece(ids), normal_mask, strict=True
            )
        ]
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.rint(scores)):
            zipf_weights = 1 / np.maximum(np.cumsum(normal_mask), 1)
            scores = np.log(zipf_weights / zipf_weights[normal_mask].sum())
        prefix = " " if model.normalize("a").startswith(SPACE_MARKER) else ""
        return cls(piece_bytes, np.where(normal_mask, scores, 0.0), byte_ids, prefix)

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes lists of piece ids to bytes."""
        piece_bytes = pa.array(self.spellings, pa.large_binary())

        def decode(ids: pa.Array) -> pa.Array:
            data, piece_offsets = byte_view(
                piece_bytes.take(ids.flatten()).fill_null(b"")
            )
            offsets = piece_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ]
            decoded = from_bytes(data, offsets, pa.large_binary())
            stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), "")
            return pc.if_else(
                pc.starts_with(decoded, self.prefix), stripped, decoded
            ).cast(pa.binary())

        return decode


def sample_pieces(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add `piece_ids` (a sampled segmentation) and `round_trip` (whether it decodes to the text).

    A segmentation is sampled in proportion to its probability to the power `alpha`: 0 is uniform,
    and large values approach the most likely one. Sampling depends only on `seed`, the row's `key`
    and its text, so it is deterministic across duplicate rows and task retries; null is a valid key.
    Texts are not normalised, out-of-vocabulary characters fall back to byte pieces, and strings such
    as `<s>` are treated as plain text. A null or empty text has no pieces. No shuffle is required.
    Texts are never truncated, empty input returns no rows, and existing columns with the output
    names are replaced.
    """
    require_columns(docs, [key, "text"], "documents")
    sampler_factory = partial(_Sampler, Vocabulary.of(tokenizer), alpha)
    return_type = "struct<piece_ids: array<int>, round_trip: boolean>"
    row_seed = xxhash64(lit(seed), key)
    return with_struct_fields(
        docs, apply_batch_udf(sampler_factory, return_type, sanitize_text(), row_seed)
    )


def decode_pieces(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode `piece_ids` into a `text` column.

    Null lists, null ids and control ids decode to empty strings, and invalid UTF-8 becomes U+FFFD.
    """
    require_columns(encoded, ["piece_ids"], "encoded documents")
    decoded = apply_batch_udf(
        Vocabulary.of(tokenizer).decoder, "binary", col("piece_ids")
    )
    return encoded.withColumn("text", make_valid_utf8(decoded.cast("string")))


class _Sampler:
    """Build piece lookup tables and run forward filtering and backward sampling on batches of texts.

    A node is the position after a byte. An edge is a piece that ends at a node. Node -1 represents
    the start of every chunk.
    """

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self.vocabulary = vocabulary
        self.decode = vocabulary.decoder()
        self.weights = alpha * vocabulary.log_probabilities
        self.lengths = np.array(
            [len(piece) for piece in vocabulary.spellings], np.int32
        )
        self.spannable = build_byte_adjacency(vocabulary.spellings)
        # Build a trie of the reversed pieces; state 0 is both the root and the no-match sentinel.
        transitions = {}
        state_to_piece = {}
        fallback_ids = set(vocabulary.byte_ids.tolist())
        for piece_id, piece in enumerate(vocabulary.spellings):
            if piece and piece_id not in fallback_ids:
                state = 0
                for byte in reversed(piece):
                    state = transitions.setdefault(
                        state << 8 | byte, len(transitions) + 1
                    )
                state_to_piece[state] = piece_id
        self.trie = np.zeros(
            (len(transitions) + 1) << 8, np.min_scalar_type(len(transitions))
        )
        self.trie[list(transitions)] = list(transitions.values())
        self.piece_of = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_of[list(state_to_piece)] = list(state_to_piece.values())

    def __call__(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        data, offsets = byte_view(with_prefix(texts, self.vocabulary.prefix))
        chunks, chunk_offsets = split_texts(
            data, offsets, ~self.spannable[data[:-1], data[1:]]
        )
        ends = byte_view(chunks)[1][1:]
        base_seeds = np.repeat(seeds.to_numpy() - offsets[:-1], np.diff(chunk_offsets))
        sampled_ids = np.full(len(data), -1, np.int32)
        # Only very long texts span multiple slices, which avoids building their full lattice at once.
        for batch in iter_slices(chunks, factor=2):
            self._sample_backward(
                chunks[batch], ends[batch], base_seeds[batch], sampled_ids
            )
        piece_positions = np.flatnonzero(sampled_ids >= 0)
        ids = to_list_array(
            sampled_ids[piece_positions], np.searchsorted(piece_positions, offsets)
        )
        round_trip = pc.equal(self.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["piece_ids", "round_trip"]
        )

    def _sample_backward(
        self,
        chunks: pa.Array,
        ends: np.ndarray,
        base_seeds: np.ndarray,
        sampled_ids: np.ndarray,
    ) -> None:
        """Sample each chunk backwards, writing each piece id to `sampled_ids` at its last byte."""
        encoded = chunks.dictionary_encode()
        last_nodes, edge_offsets, pieces, sources, thresholds = self._filter_forward(
            encoded.dictionary
        )
        node = last_nodes[encoded.indices.to_numpy()]
        while len(node):
            # The random number is a hash of the row's seed and the position in its text.
            draw = (
                mix_hashes((base_seeds + ends).view(np.uint64)) >> (64 - _RANDOM_BITS)
            ).view(np.int64)
            edge = edge_offsets[node]
            pending = np.flatnonzero(draw >= thresholds[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draw[pending] >= thresholds[edge[pending]]]
            piece, node = pieces[edge], sources[edge]
            sampled_ids[ends - 1] = piece
            active = np.flatnonzero(node >= 0)
            node = node[active]
            ends = (ends - self.lengths[piece])[active]
            base_seeds = base_seeds[active]

    def _filter_forward(self, chunks: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each chunk's last node, each node's edge offset, and edge pieces, sources and thresholds.

        Thresholds are cumulative probabilities: sampling picks a node's first edge whose threshold
        exceeds the draw. Nodes are numbered by depth within their chunk, so each step is vectorised
        over the same depth of all chunks.
        """
        data, offsets = byte_view(chunks)
        depths = ranges(np.ones(len(chunks), np.int64), np.diff(offsets))
        positions = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        depths = depths[positions]
        node_ids = np.empty_like(positions)
        node_ids[positions] = np.arange(len(positions))

        targets, pieces = self._edges(data, positions, depths)
        edge_offsets = lengths_to_offsets(np.bincount(targets, minlength=len(data)))
        lengths = self.lengths[pieces]
        sources = np.where(
            lengths < depths[targets], node_ids[positions[targets] - lengths], -1
        )

        log_mass = np.zeros(len(data) + 1)
        scores = self.weights[pieces]
        for low, high in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            scores[edges] += log_mass[sources[edges]]
            starts = edge_offsets[low:high] - edges.start
            log_mass[low:high] = np.logaddexp.reduceat(scores[edges], starts)

        cum_probs = lengths_to_offsets(
            (np.exp(scores - log_mass[targets]) * 2**_RANDOM_BITS).astype(np.int64)
        )
        thresholds = cum_probs[1:] - cum_probs[edge_offsets[targets]]
        thresholds[edge_offsets[1:] - 1] = 2**_RANDOM_BITS
        return node_ids[offsets[1:] - 1], edge_offsets, pieces, sources, thresholds

    def _edges(
        self, data: np.ndarray, positions: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's target node and piece, ordered by node and then longest piece first.

        Nodes with no matching piece get a byte fallback edge.
        """
        nodes = []
        pieces = []
        unmatched = np.ones(len(data), bool)
        active = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        length = 0
        while len(active):
            state = self.trie[state << 8 | data[positions[active] - length]].astype(
                np.int64
            )
            piece, length = self.piece_of[state], length + 1
            matched = np.flatnonzero(piece >= 0)
            nodes.append(active[matched])
            pieces.append(piece[matched])
            unmatched[nodes[-1]] = False
            remaining = np.flatnonzero((state > 0) & (depths[active] > length))
            active = active[remaining]
            state = state[remaining]
        nodes = np.concatenate([np.flatnonzero(unmatched), *reversed(nodes)])
        pieces = np.concatenate(
            [self.vocabulary.byte_ids[data[positions[unmatched]]], *reversed(pieces)]
        )
        order = np.argsort(nodes, kind="stable")
        return nodes[order], pieces[order]
