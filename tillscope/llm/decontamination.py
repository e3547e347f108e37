"""Detect benchmark contamination in documents using sliding windows of weighted shingles.

For each distinct item length, a window of that many shingles slides over each document. Windows
with too little weighted overlap with the union of all items of that length are pruned, which
eliminates nearly all windows in a clean corpus. An inverted index from shingles to items pairs each
remaining window with the items it overlaps sufficiently. Neither filter has false negatives, and
candidates are then verified by exact weighted shingle similarity.

Each match also reports the Hamming distance between the weighted SimHash fingerprints. It cannot be
used for candidate generation: no radius below 64 bits covers every sufficiently similar window.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillscope.errors import require_columns
from tillscope.functions.rows import evaluate_once
from tillscope.llm.batches import (
    WordCache,
    to_list_array,
    apply_batch_udf,
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    ranges,
    mix_hashes,
    split_words,
)
from tillscope.llm.documents import (
    ROW_KEY,
    row_key,
    with_prefix_sums,
    sanitize_text,
    join_findings,
)
from tillscope.operators.joins import lookup_join
from tillscope.sources.scratch import materialize

# A weighted shingle is packed into one long: its hash, with the weight in the lowest four bits.
_WEIGHT_MASK = 15
_TOP_WEIGHT = 8
_SIEVE_BITS = 24
# Maximum number of 64-bit words in the Bloom filter used for large benchmarks. A shingle's high
# bits select the word, and the six bits at each shift select a bit within that word.
_MOST_FILTER_WORDS = 4_000_000
_FILTER_BIT_SHIFTS = range(4, 34, 6)
_FILTER_WORD_SHIFT = 34
_WINDOWS_PER_RUN = 4_096
_WORD = r"[\p{L}\p{M}\p{N}]+"

_SHINGLES = "array<struct<shingle: long, width: int>>"
_RUNS = "array<struct<item: long, first: int, shingles: array<long>, fingerprints: array<long>>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    `similarity` is the minimum weighted Dice coefficient of the two shingle sets. A shingle's
    weight starts at 8 and drops by one each time its item frequency doubles, which down-weights
    common phrases. By default only similarity applies; a `radius` below 64 also limits the Hamming
    distance between fingerprints. The benchmark is broadcast in chunks of `portion_entries`
    shingles and index rows (plus at most one item). The corpus is always scanned once: with
    multiple chunks, that scan selects candidate documents, and only those are matched per chunk.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 64
    portion_entries: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError(f"{self} is out of range")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window for each contaminated (`doc_id`, `item_id`) pair.

    Each row has `similarity`, Hamming `distance`, zero-based `first_word` and the item's `n_words`.
    Words are runs of letters and digits, compared after NFKC normalization and case folding. A
    document shorter than an item is treated as one window. An item shorter than a shingle is
    treated as one shingle and matches wherever its words appear consecutively.

    Null texts, and texts or items with no words, never match. Duplicate rows produce one result,
    and ties go to the earliest window. A null ID is treated like any other ID. Texts are never
    truncated, empty input returns no rows, and other columns are ignored.
    """
    best = F.max(
        struct("similarity", -col("first_word"), "distance", "first_word", "n_words")
    )
    matches = (
        _find_matches(docs, benchmark, matching)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
    )
    match_cols = [
        f"best.{name}" for name in ("similarity", "distance", "first_word", "n_words")
    ]
    return matches.select("doc_id", "item_id", *match_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose own text has a `find_contamination` match, leaving other rows unchanged.

    `docs` is scanned more than once, so it should be stored or materialized.
    """
    contaminated = materialize(
        _find_matches(docs, benchmark, matching).groupBy(*ROW_KEY).count()
    )
    return join_findings(docs, contaminated).filter(isnull("count")).select("row.*")


def window_fingerprints(shingles: np.ndarray, length: int) -> np.ndarray:
    """Compute the SimHash of each window of `length` weighted shingles using prefix sums."""
    hashes = mix_hashes((shingles & ~_WEIGHT_MASK).view(np.uint64))
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.int8) - 1
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(
        signs * (shingles & _WEIGHT_MASK).astype(np.int8)[:, None], axis=0, out=sums[1:]
    )
    return np.packbits(sums[length:] > sums[:-length]).view(np.int64)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    items = materialize(_build_weighted_items(benchmark, matching))
    max_chunk_id = items.agg(F.max("portion")).first()[0]
    if not max_chunk_id:
        return _match_portion(docs, items, matching)
    candidates = materialize(
        docs.select("doc_id", "text").filter(_bloom_prefilter(items, matching))
    )
    chunks = [
        items.filter(col("portion") == chunk_id) for chunk_id in range(max_chunk_id + 1)
    ]
    # Match chunks sequentially so that their broadcasts are not all needed at once.
    matches = [
        materialize(_match_portion(candidates, chunk, matching)) for chunk in chunks
    ]
    return reduce(DataFrame.union, matches)


def _build_weighted_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each distinct item with its weighted `width`-word shingles, fingerprint and chunk."""
    shingles = apply_batch_udf(
        partial(_make_shingler, matching), _SHINGLES, col("text")
    )
    deduped = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    exploded = materialize(
        deduped.select("item_id", xxhash64("text").alias("wording"), inline(shingles))
    )
    log2_frequency = F.length(F.bin(count_distinct("wording"))) - 1
    weight = greatest(_TOP_WEIGHT - log2_frequency, lit(1)).alias("weight")
    weighted = lookup_join(
        exploded, materialize(exploded.groupBy("shingle").agg(weight)), ["shingle"]
    )
    items = weighted.groupBy("item_id", "wording", "width").agg(
        collect_list(col("shingle") + col("weight")).alias("all_shingles"),
        # Each shingle is sent to executors twice: with its item and as an inverted index row.
        (2 * count("*")).alias("entries"),
    )
    all_shingles = col("all_shingles")
    return with_prefix_sums(
        items, ["entries", "wording", "item_id"], ["entries"]
    ).select(
        "item_id",
        col("entries_before").alias("item"),
        floor(col("entries_before") / matching.portion_entries).alias("portion"),
        "width",
        size(all_shingles).alias("length"),
        array_distinct(all_shingles).alias("item_shingles"),
        _weight(array_distinct(all_shingles)).alias("item_weight"),
        apply_batch_udf(lambda: _item_fingerprints, "long", all_shingles).alias(
            "item_fingerprint"
        ),
    )


def _match_portion(
    docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return all verified window matches for one bounded chunk of items, without a shuffle."""
    finder_factory = partial(
        _make_candidate_run_finder, _Lexicon.of(items, matching.similarity)
    )
    windows = docs.select(
        "doc_id",
        *row_key(),
        inline(apply_batch_udf(finder_factory, _RUNS, sanitize_text())),
    ).select("*", posexplode("fingerprints").alias("shift", "fingerprint"))
    candidates = windows.join(broadcast(items), "item")
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    window = array_distinct(F.slice("shingles", col("shift") + 1, col("length")))
    overlap = _weight(array_intersect(window, "item_shingles"))
    return candidates.select(
        "doc_id",
        *ROW_KEY,
        "item_id",
        bit_count(diff_bits).alias("distance"),
        (col("first") + col("shift")).alias("first_word"),
        (col("length") + col("width") - 1).alias("n_words"),
        evaluate_once(similarity=2 * overlap / (_weight(window) + col("item_weight"))),
    ).filter(
        (col("similarity") >= matching.similarity)
        & (col("distance") <= matching.radius)
    )


def _bloom_prefilter(items: DataFrame, matching: MatchConfig) -> Column:
    """Build a size-bounded Bloom filter predicate with no false negatives and few false positives.

    Items are bucketed by shingle width and floor(log2(length)). Each bucket has one test: whether a
    window the size of its longest item could reach its lowest overlap threshold.
    """
    buckets = items.groupBy("width", F.length(F.bin("length"))).agg(
        F.max("length").alias("longest"),
        F.min(_min_overlap_weight(matching.similarity)).alias("needed"),
        F.sum("length").alias("shingles"),
    )
    rows = buckets.collect()
    shingle = col("shingle")
    bloom = np.zeros(
        min(sum(row.shingles for row in rows), _MOST_FILTER_WORDS), np.int64
    )
    positions = [
        shiftright(shingle, shift).bitwiseAND(63).cast("int")
        for shift in _FILTER_BIT_SHIFTS
    ]
    masks = [call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions]
    bloom_words = (
        items.select(explode("item_shingles").alias("shingle"))
        .groupBy(pmod(shiftright(shingle, _FILTER_WORD_SHIFT), lit(len(bloom))))
        .agg(bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)))
        .toArrow()
    )
    bloom[bloom_words[0].to_numpy()] = bloom_words[1].to_numpy()
    thresholds = {}
    for row in rows:
        thresholds.setdefault(row.width, {})[row.longest] = row.needed
    return apply_batch_udf(
        partial(_make_bloom_checker, bloom, thresholds), "boolean", sanitize_text()
    )


def _min_overlap_weight(similarity: float) -> Column:
    """Return the minimum weighted overlap required for a window to match an item."""
    # Window weight is at least the overlap, so Dice >= s requires s / (2 - s) of the item's weight.
    return greatest(floor(col("item_weight") * (similarity / (2 - similarity))), lit(1))


def _weight(shingles: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        shingles, zero, lambda acc, shingle: acc + shingle.bitwiseAND(_WEIGHT_MASK)
    )


@dataclass(frozen=True, eq=False)
class _Lexicon:
    """Inverted index from sorted (weighted shingle, item length) keys to benchmark items.

    The postings for key `i` are at `offsets[i]:offsets[i + 1]` in `items`, with each item's minimum
    overlap weight in `item_needs`. `needed` holds the minimum overlap weight per item length, and
    `widths` lists the distinct shingle sizes in words.
    """

    shingles: np.ndarray
    lengths: np.ndarray
    needed: dict[int, int]
    widths: list[int]
    offsets: np.ndarray
    items: np.ndarray
    item_needs: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, similarity: float) -> "_Lexicon":
        threshold = _min_overlap_weight(similarity)
        index = items.select(
            explode("item_shingles"), "length", "item", threshold, "width"
        ).toArrow()
        rows = np.array([column.to_numpy() for column in index.columns[:4]])
        rows = rows[:, np.lexsort((rows[1], rows[0]))]
        keys, counts = np.unique(rows[:2], axis=1, return_counts=True)
        thresholds = items.groupBy("length").agg(F.min(threshold))
        widths = index["width"].unique().to_pylist()
        return cls(
            *keys,
            dict(thresholds.collect()),
            widths,
            lengths_to_offsets(counts),
            *rows[2:],
        )

    def item_windows(
        self, hits: np.ndarray, key_ids: np.ndarray, span_size: int, length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item, first start, last start) runs of windows that meet an item's threshold.

        The windows lie in a span of `span_size` shingles, where the index keys `key_ids` occur at
        positions `hits`.
        """
        counts = self.offsets[key_ids + 1] - self.offsets[key_ids]
        rows = ranges(self.offsets[key_ids], counts)
        order = np.argsort(self.items[rows], kind="stable")
        rows = rows[order]
        hits = np.repeat(hits, counts)[order]
        weights = np.repeat(self.shingles[key_ids] & _WEIGHT_MASK, counts)[order]
        items, starts, sizes = np.unique(
            self.items[rows], return_index=True, return_counts=True
        )
        thresholds = self.item_needs[rows[starts]]
        bounds = np.array([0, span_size])
        for i in np.flatnonzero(np.add.reduceat(weights, starts) >= thresholds):
            group = slice(starts[i], starts[i] + sizes[i])
            for _, *run in _candidate_window_runs(
                hits[group], weights[group], bounds, length, thresholds[i]
            ):
                yield items[i], *run


def _make_word_hasher() -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to word hashes and per-text offsets."""
    find_words = regex.compile(_WORD).findall

    def hash_tokens(tokens: list[str]) -> Iterator[list[int]]:
        for token in tokens:
            words = find_words(unicodedata.normalize("NFKC", token).casefold())
            yield [xxh64_intdigest(word.encode()) for word in words]

    cache = WordCache(hash_tokens, "Q")
    return lambda texts: cache(*split_words(texts))


def _compute_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unweighted shingles of `width` hashed words, and their per-text offsets."""
    hashes, offsets = ngram_hashes(words, offsets, width)
    return hashes.view(np.int64) & ~_WEIGHT_MASK, offsets


def _make_shingler(matching: MatchConfig) -> Callable[[pa.Array], pa.Array]:
    """Build a kernel that shingles items, capping the width at each item's word count."""
    hash_words = _make_word_hasher()

    def shingle_texts(texts: pa.Array) -> pa.Array:
        words, word_offsets = hash_words(texts)
        widths = np.clip(np.diff(word_offsets), 1, matching.shingle_words).astype(
            np.int32
        )
        offsets = lengths_to_offsets(np.diff(word_offsets) - widths + 1)
        shingles = np.zeros(offsets[-1], np.int64)
        shingle_widths = widths[parent_indices(offsets)]
        for width in np.unique(shingle_widths).tolist():
            hashes, starts = _compute_shingles(words, word_offsets, width)
            shingles[shingle_widths == width] = hashes[
                widths[parent_indices(starts)] == width
            ]
        structs = pa.StructArray.from_arrays(
            [shingles, shingle_widths], ["shingle", "width"]
        )
        return to_list_array(structs, offsets)

    return shingle_texts


def _item_fingerprints(items: pa.Array) -> pa.Array:
    fingerprints = [
        window_fingerprints(item.values.to_numpy(), len(item))[0] for item in items
    ]
    return pa.array(fingerprints, pa.int64())


def _make_bloom_checker(
    bloom: np.ndarray, needed: dict[int, dict[int, int]]
) -> Callable[[pa.Array], pa.Array]:
    """Build a kernel that flags texts in which any window has enough Bloom filter hits."""
    hash_words = _make_word_hasher()

    def flag_candidates(texts: pa.Array) -> pa.Array:
        hashed_words = hash_words(texts)
        is_candidate = np.zeros(len(texts), bool)
        for width, thresholds in needed.items():
            hashes, offsets = _compute_shingles(*hashed_words, width)
            bloom_words = bloom[(hashes >> _FILTER_WORD_SHIFT) % len(bloom)]
            bits = (
                bloom_words >> (hashes >> shift & 63) for shift in _FILTER_BIT_SHIFTS
            )
            hits = np.flatnonzero(reduce(np.bitwise_and, bits, 1))
            weights = np.full(len(hits), _TOP_WEIGHT)
            for length, threshold in thresholds.items():
                for text_idx, _, _ in _candidate_window_runs(
                    hits, weights, offsets, length, threshold
                ):
                    is_candidate[text_idx] = True
        return pa.array(is_candidate)

    return flag_candidates


def _make_candidate_run_finder(lexicon: _Lexicon) -> Callable[[pa.Array], pa.Array]:
    """Build a kernel that finds runs of consecutive candidate windows in each text."""
    hash_words = _make_word_hasher()
    prefix_bitmap = np.zeros(1 << _SIEVE_BITS, bool)
    prefix_bitmap[lexicon.shingles >> (64 - _SIEVE_BITS)] = True
    longs = pa.list_(pa.int64())
    fields = {
        "item": pa.int64(),
        "first": pa.int32(),
        "shingles": longs,
        "fingerprints": longs,
    }

    def iter_runs(
        hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        candidates = np.flatnonzero(prefix_bitmap[hashes >> (64 - _SIEVE_BITS)])
        low = np.searchsorted(lexicon.shingles, hashes[candidates])
        counts = (
            np.searchsorted(
                lexicon.shingles, hashes[candidates] | _WEIGHT_MASK, "right"
            )
            - low
        )
        positions = np.repeat(candidates, counts)
        entries = ranges(low, counts)
        shingles = hashes | _TOP_WEIGHT
        lengths = lexicon.lengths[entries]
        shingles[positions] = lexicon.shingles[entries]

        for length in np.unique(lengths).tolist():
            hits = positions[lengths == length]
            key_ids = entries[lengths == length]
            weights = shingles[hits] & _WEIGHT_MASK
            threshold = lexicon.needed[length]
            for text_idx, begin, end in _candidate_window_runs(
                hits, weights, offsets, length, threshold
            ):
                span = shingles[begin : min(end + length, offsets[text_idx + 1])]
                in_span = slice(*np.searchsorted(hits, [begin, begin + len(span)]))
                item_runs = lexicon.item_windows(
                    hits[in_span] - begin, key_ids[in_span], len(span), length
                )
                for item, first, last in item_runs:
                    run_shingles = span[first : last + length]
                    fingerprints = window_fingerprints(
                        run_shingles, min(length, len(run_shingles))
                    )
                    yield text_idx, (
                        item,
                        begin + first - offsets[text_idx],
                        run_shingles,
                        fingerprints,
                    )

    def find_runs(texts: pa.Array) -> pa.Array:
        hashed_words = hash_words(texts)
        runs = [[] for _ in range(len(texts))]
        for width in lexicon.widths:
            for text_idx, run in iter_runs(*_compute_shingles(*hashed_words, width)):
                runs[text_idx].append(run)
        return pa.array(runs, pa.list_(pa.struct(fields)))

    return find_runs


def _candidate_window_runs(
    hits: np.ndarray, weights: np.ndarray, offsets: np.ndarray, length: int, needed: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, first start, last start) runs of windows with hit weight >= `needed`."""
    prefix_sums = lengths_to_offsets(weights)
    threshold_idx = np.searchsorted(prefix_sums[1:], prefix_sums[:-1] + needed)
    meets_threshold = threshold_idx < len(hits)
    first_hit = hits[meets_threshold]
    last_hit = hits[threshold_idx[meets_threshold]]
    text_idx = np.searchsorted(offsets, first_hit, "right") - 1
    begin = offsets[text_idx]
    end = offsets[text_idx + 1]
    first = np.maximum(last_hit - length + 1, begin)
    last = np.minimum(first_hit, np.maximum(end - length, begin))
    is_valid = (first <= last) & (last_hit < end)
    text_idx = text_idx[is_valid]
    first = first[is_valid]
    last = last[is_valid]
    run_starts = np.flatnonzero(first > np.append(-1, last[:-1]))
    for run_start, run_end in zip(
        run_starts, np.append(run_starts[1:], len(first)) - 1
    ):
        for start in range(first[run_start], last[run_end] + 1, _WINDOWS_PER_RUN):
            yield text_idx[run_start], start, min(
                start + _WINDOWS_PER_RUN - 1, last[run_end]
            )
