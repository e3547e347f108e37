"""Near-duplicate document detection using SimHash fingerprints and pivot-based filtering.

Hamming distances are computed from each distinct fingerprint to a fixed set of pivots. By the
triangle inequality, a pair can be pruned if its distances to any pivot differ by more than the
radius; the exact Hamming distance is computed only for the remaining candidate pairs.

To distribute the search, fingerprints are bucketed so that any two within the radius share a
bucket, and skewed buckets are split into tiles. Neither step loses a match. Each task emits only
enough edges to keep its components connected, rather than all pairs in a component.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sign,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillscope.errors import require_columns
from tillscope.llm.batches import (
    apply_batch_udf,
    byte_view,
    ranges,
    mix_hashes,
    split_words,
)
from tillscope.llm.components import connected_components
from tillscope.llm.documents import ROW_KEY, row_key, sanitize_text, join_findings
from tillscope.operators.joins import lookup_join
from tillscope.operators.partitioning import get_shuffle_partitions
from tillscope.sources.scratch import materialize

_HASH_SEED = 42
_NUM_PIVOTS = 32
# These three affect performance only: the target bucket size, the fingerprints per side of a
# tile, and the rows a task holds in memory at once.
_BUCKET_ROWS = 64
_TILE_ROWS = 512
_BUNDLE_ROWS = 20_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text column, as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in over half
    the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint zero.
    """
    return apply_batch_udf(lambda: partial(_simhash_batch, shingle_words), "long", text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every row.

    Documents are connected if their fingerprints differ in at most `radius` bits, and
    `component_id` is the smallest id in a document's connected component. Null texts and texts with
    no words share fingerprint zero. A component whose ids are all null has a null id. Duplicate
    rows are preserved. Texts are never truncated, empty input returns no rows, and other columns
    are ignored.
    """
    grouped = _assign_components(docs, shingle_words, radius)
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept (nulls last), with ties broken by row hashes.
    `docs` is read more than once, so it should be stored or materialised.
    """
    duplicates = _assign_components(docs, shingle_words, radius).filter(
        isnotnull("keeper")
    )
    is_canonical = struct(*ROW_KEY) == col("keeper")
    keep_flags = materialize(
        duplicates.groupBy(*ROW_KEY, is_canonical.alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    flagged = join_findings(docs, keep_flags)
    deduped = flagged.filter(isnull("stays")).select("row")
    if not keep_flags.filter("stays").isEmpty():
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduped = deduped.union(
            flagged.filter("stays").groupBy(*ROW_KEY).agg(canonical_row).select("row")
        )
    return deduped.select("row.*")


def find_similarity_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connectivity as all pairs within `radius` bits.

    `fingerprints` must be materialised and have one row per `fingerprint`.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits")
    count = fingerprints.count()
    fingerprint = col("fingerprint")
    masks = bucket_masks(count, radius)
    buckets = [xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    bucketed = fingerprints.select(
        fingerprint, explode(array(*buckets)).alias("bucket")
    )

    split_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / tile_rows).alias("sides")
    )
    skewed_buckets = materialize(split_counts.filter("sides > 1"))
    tiled_rows = tile_rows * (
        skewed_buckets.agg(F.sum(col("sides") * col("sides"))).first()[0] or 0
    )
    num_bundles = max(
        (count * len(masks) + tiled_rows) // _BUNDLE_ROWS,
        4 * get_shuffle_partitions(bucketed),
    )

    # Split skewed buckets and create one tile per unordered pair of splits, including self-pairs.
    num_splits = coalesce("sides", lit(1))
    split_id = pmod(xxhash64(fingerprint), num_splits)
    other_split_id = col("met")
    tiles = (
        lookup_join(bucketed, skewed_buckets, ["bucket"], "left")
        .withColumn("met", explode(sequence(lit(0), num_splits - 1)))
        .select(
            xxhash64(
                "bucket",
                least(split_id, other_split_id),
                greatest(split_id, other_split_id),
            ).alias("tile"),
            sign(split_id - other_split_id).cast("byte").alias("side"),
            "fingerprint",
        )
    )

    def search_bundle(bundle: pa.Table) -> pa.Table:
        return _search_tiles(bundle, radius)

    # Pivot distances are four times the size of the fingerprints, so compute them after the shuffle.
    bundled = tiles.withColumn("bundle", pmod("tile", lit(num_bundles))).repartition(
        "bundle"
    )
    with_distances = bundled.withColumn("distances", pivot_distances(fingerprint))
    return with_distances.groupBy("bundle").applyInArrow(
        search_bundle, "one long, other long"
    )


def pivot_distances(fingerprint: Column) -> Column:
    """Return the Hamming distances from a fingerprint to a fixed set of pseudorandom pivots."""
    pivots = (
        mix_hashes(np.arange(1, _NUM_PIVOTS + 1, dtype=np.uint64))
        .view(np.int64)
        .tolist()
    )
    return array(
        *[bit_count(fingerprint.bitwiseXOR(pivot)).cast("byte") for pivot in pivots]
    )


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    The bits are split into blocks. Such a pair differs in at most `radius` blocks, so each mask
    excludes that many. More blocks give more masks but smaller buckets; the block count is chosen
    to minimise the estimated cost for `num_fingerprints`.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_rows = num_fingerprints / 2 ** (64 * (num_blocks - radius) / num_blocks)
        return math.comb(num_blocks, radius) * (_BUCKET_ROWS + bucket_rows)

    num_blocks = min(range(radius + 1, 65), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return narrow rows with `component_id` and `keeper` (canonical row key), null for singletons."""
    require_columns(docs, ["doc_id", "text"], "documents")
    fingerprint = simhash(sanitize_text(), shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select("doc_id", *row_key(), fingerprint))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    roots = materialize(
        connected_components(find_similarity_edges(distinct_fingerprints, radius))
    )
    duplicates = materialize(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR root IS NOT NULL")
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    canonical_row = F.min("first")
    components = materialize(
        duplicates.groupBy("root").agg(
            canonical_row["doc_id"].alias("component_id"),
            struct(*[canonical_row[name].alias(name) for name in ROW_KEY]).alias(
                "keeper"
            ),
        )
    )
    component_lookup = materialize(
        lookup_join(duplicates, components, ["root"]).drop("root", "first")
    )
    return lookup_join(fingerprinted, component_lookup, ["fingerprint"], "left")


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = byte_view(pc.binary_replace_slice(words, 0, 0, " "))
    buffer = data.tobytes()
    num_words = np.diff(offsets)
    num_shingles = np.maximum(num_words - shingle_words + 1, np.minimum(num_words, 1))
    text_idx = np.repeat(np.arange(len(texts)), num_shingles)
    start_word = ranges(offsets[:-1], num_shingles)
    end_word = np.minimum(start_word + shingle_words, offsets[1:][text_idx])
    bounds = zip(
        memoryview(byte_offsets[start_word] + 1),
        memoryview(byte_offsets[end_word]),
        strict=True,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[a:b], _HASH_SEED) for a, b in bounds), "<u8"
    )

    # Build a histogram of byte values per text, then convert it to counts for each of the eight bits.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bit_counts = [
        np.bincount(text_idx << 8 | byte, minlength=len(texts) << 8).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > num_shingles[:, None]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())


def _search_tiles(bundle: pa.Table, radius: int) -> pa.Table:
    """Scan tiles by distance to the first pivot and return edges to each component's smallest node."""
    tile, side, fingerprint = (
        bundle[name].to_numpy() for name in ("tile", "side", "fingerprint")
    )
    distances = pc.list_flatten(bundle["distances"]).to_numpy().reshape(len(bundle), -1)
    order = np.lexsort((distances[:, 0], tile))
    tile = tile[order]
    side = side[order]
    distances = distances[order]
    nodes, node_ids = np.unique(fingerprint[order], return_inverse=True)
    first_distance = distances[:, 0].copy()
    roots = np.arange(len(nodes))

    active, offset = np.arange(len(tile)), 0
    while len(active):
        offset += 1
        active = active[active + offset < len(tile)]
        other = active + offset
        active = active[
            (tile[other] == tile[active])
            & (first_distance[other] - first_distance[active] <= radius)
        ]
        other = active + offset
        pairs = active[
            (side[active] * side[other] <= 0)
            & (roots[node_ids[active]] != roots[node_ids[other]])
        ]
        lower_bound = np.abs(distances[pairs] - distances[pairs + offset]).max(axis=1)
        candidates = pairs[lower_bound <= radius]
        src = node_ids[candidates]
        dst = node_ids[candidates + offset]
        within_radius = (
            np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64)) <= radius
        )
        _union_components(roots, src[within_radius], dst[within_radius])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"one": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair of nodes in place; `roots` maps each node to the smallest in its component."""
    while not np.array_equal(left := roots[src], right := roots[dst]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
