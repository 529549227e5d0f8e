"""Detect benchmark contamination in documents using sliding-window SimHash.

A window with the same word count as a benchmark item slides over each document. Its fingerprint is
looked up in a multi-index of item fingerprints, which returns every item within a Hamming radius
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012).
Each candidate is then verified by the exact weighted Jaccard similarity of word shingles. Each
shingle occurrence is weighted by its byte length, which downweights runs of short, common words.

Multi-line items are often quoted only in part, and line deduplication can remove lines from a full
quotation, so each long line of an item is also indexed as a separate item.

Windows with too little shingle overlap to pass verification are pruned before fingerprinting, which
does not affect the results. The corpus is scanned once per benchmark shard, without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trastienda.llm.documents import DOC_KEY, select_with_doc_key, join_on_doc_key
from trastienda.llm.hashing import (
    unpack_bits,
    normalize_words,
    pack_bits,
    hash_items,
    ngram_hashes,
    expand_ranges,
)
from trastienda.llm.tasks import map_rows, staged
from trastienda.operators.dedup import top_n_per_key
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join

_WINDOW_BATCH_SIZE = 256
_LEAK_SCHEMA = (
    "item_id long, similarity double, first_word int, n_words int, whole boolean"
)


class Leak(NamedTuple):
    """The text window that best matches a full item (`whole` is true) or one of its lines."""

    item_id: int | None
    similarity: float
    first_word: int
    n_words: int
    whole: bool


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds and benchmark shard size for leak detection.

    At a similarity of 0.8, fingerprints differ in 10 of 64 bits on average, and in more than 20 in
    about 1 of 3,000 cases. `shard_bytes` limits the item text in each broadcast index.

    Lines with at least `min_line_words` words are also matched individually. Lines shared by more
    than `max_line_items` items are treated as boilerplate instructions and matched only as part of
    the full item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 20
    blocks: int = 7
    shard_bytes: int = 16_000_000
    min_line_words: int = 8
    max_line_items: int = 10


class HammingIndex:
    """Multi-index for finding all fingerprints within Hamming distance `radius` of a query.

    A match differs from the query by at most `radius // blocks` bits in at least one block, so it
    is enough to probe each block's sorted values for those few variants.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = []
        for block in np.array_split(np.arange(64), blocks):
            bits = [1 << int(bit) for bit in block]
            flip_counts = range(radius // blocks + 1)
            flip_masks = [
                sum(subset)
                for count in flip_counts
                for subset in combinations(bits, count)
            ]
            mask = np.uint64(sum(bits))
            order = np.argsort(fingerprints & mask)
            values = fingerprints[order] & mask
            self._blocks.append((mask, np.array(flip_masks, np.uint64), values, order))

    def within_radius(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return the (query index, stored fingerprint index) pairs within the radius."""
        matches = set()
        for mask, flip_masks, values, order in self._blocks:
            probes = ((queries & mask)[:, None] ^ flip_masks).ravel()
            starts = values.searchsorted(probes)
            ends = values.searchsorted(probes, "right")
            probe_idx, sorted_idx = expand_ranges(starts, ends)
            query_idx = probe_idx // len(flip_masks)
            stored_idx = order[sorted_idx]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
                <= self._radius
            )
            matches.update(
                zip(query_idx[in_radius].tolist(), stored_idx[in_radius].tolist())
            )
        return matches


@dataclass(frozen=True)
class Shingles:
    """Hashes and weights of a text's shingles, in text order."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], width: int) -> Shingles:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return cls(ngram_hashes(hash_items(words), width), _window_sums(lengths, width))

    def __len__(self) -> int:
        return len(self.hashes)

    def __getitem__(self, key: slice) -> Shingles:
        return Shingles(self.hashes[key], self.weights[key])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Compute the weighted SimHash of every window of `window_size` shingles."""
        weighted_bits = (
            2 * unpack_bits(self.hashes).astype(np.int64) - 1
        ) * self.weights[:, None]
        return pack_bits(_window_sums(weighted_bits, window_size) > 0)

    def similarity(self, other: Shingles) -> float:
        """Compute the weighted Jaccard similarity: intersection weight over union weight."""
        left, right = (
            Counter(zip(s.hashes.tolist(), s.weights.tolist())) for s in (self, other)
        )
        intersection = sum(
            weight * count for (_, weight), count in (left & right).items()
        )
        return intersection / int(
            self.weights.sum() + other.weights.sum() - intersection
        )


def _window_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=prefix_sums[1:])
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return sorted_hashes.take(sorted_hashes.searchsorted(hashes), mode="clip") == hashes


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    whole: bool
    shingles: Shingles


class _ItemSizeGroup:
    """Benchmark items with the same shingle count, which are matched against the same windows."""

    def __init__(self, items: list[_BenchmarkItem], config: LeakSearchConfig) -> None:
        self._items = items
        self._size = len(items[0].shingles)
        self._least = config.min_similarity
        self._width = config.shingle_words
        self.known = np.unique(np.concatenate([item.shingles.hashes for item in items]))
        fingerprints = np.concatenate(
            [item.shingles.fingerprints(self._size) for item in items]
        )
        self._index = HammingIndex(fingerprints, config.radius, config.blocks)

    def matches(self, shingles: Shingles) -> Iterator[Leak]:
        """Yield the best-matching window for each item found in a text's shingles."""
        window_size = min(self._size, len(shingles))
        best_by_item = {}
        # Visit candidates by descending upper bound so that most can skip verification.
        for upper_bound, neg_start, item_idx in sorted(
            self._candidates(shingles, window_size), reverse=True
        ):
            if (upper_bound, neg_start) > (
                current_best := best_by_item.get(item_idx, (0, 0))
            ):
                window = shingles[-neg_start : window_size - neg_start]
                similarity = self._items[item_idx].shingles.similarity(window)
                best_by_item[item_idx] = max(current_best, (similarity, neg_start))
        for item_idx, (similarity, neg_start) in best_by_item.items():
            if similarity >= self._least:
                item_id, is_whole, _ = self._items[item_idx]
                yield Leak(
                    item_id,
                    similarity,
                    -neg_start,
                    window_size + self._width - 1,
                    is_whole,
                )

    def _candidates(
        self, shingles: Shingles, window_size: int
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (similarity upper bound, negated window start, item index) per fingerprint match.

        The upper bound is the fraction of the window's weight from shingles found in any item.
        """
        overlap_weight = _window_sums(
            shingles.weights * _isin_sorted(shingles.hashes, self.known), window_size
        )
        upper_bounds = overlap_weight / _window_sums(shingles.weights, window_size)
        candidate_starts = np.flatnonzero(upper_bounds >= self._least)
        batches = np.split(
            candidate_starts,
            np.flatnonzero(np.diff(candidate_starts // _WINDOW_BATCH_SIZE)) + 1,
        )
        for starts in filter(len, batches):
            fingerprints = shingles[starts[0] : starts[-1] + window_size].fingerprints(
                window_size
            )[starts - starts[0]]
            for window_idx, item_idx in self._index.within_radius(fingerprints):
                yield upper_bounds[starts[window_idx]], -int(
                    starts[window_idx]
                ), item_idx


class _BenchmarkShard:
    """A size-limited benchmark shard, indexed for lookup on the executors."""

    def __init__(self, items: Iterable[Row], config: LeakSearchConfig) -> None:
        self._width = config.shingle_words
        items_by_size = defaultdict(list)
        for item_id, text, is_whole in items:
            words = normalize_words(text)
            if len(words) >= self._width and (
                is_whole or len(words) >= config.min_line_words
            ):
                items_by_size[len(words)].append(
                    _BenchmarkItem(item_id, is_whole, Shingles.of(words, self._width))
                )
        self._groups = [
            _ItemSizeGroup(group_items, config)
            for group_items in items_by_size.values()
        ]
        group_hashes = [group.known for group in self._groups]
        self._known = np.unique(np.concatenate([np.zeros(1, np.uint64), *group_hashes]))

    def leaks(self, text: str | None) -> list[Leak]:
        """Return the best-matching window for each item and item line found in the text."""
        words = normalize_words(text)
        if not _isin_sorted(
            ngram_hashes(hash_items(words), self._width), self._known
        ).any():
            return []
        shingles = Shingles.of(words, self._width)
        return [leak for group in self._groups for leak in group.matches(shingles)]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Find the `benchmark` (item_id, text) items in each document, with one row per row of `docs`.

    Returns `doc_id`, `contaminated`, `similarity` (of the best match, or 0 if none) and `leaks`, an
    array of (`item_id`, `similarity`, `first_word`, `n_words`, `whole`) sorted by item. If only
    lines of an item matched, `whole` is false and the fields describe the longest matching line.

    Case and punctuation are ignored. Null and empty texts are uncontaminated, and a text shorter
    than an item is treated as a single window. Null items, items shorter than a shingle and an
    empty benchmark match nothing. Ties go to the earliest window. Duplicate documents produce
    identical rows, and duplicate items count once.
    """
    texts = select_with_doc_key(docs, "text")
    matches = union_by_name(
        [_scan(texts, items, config) for items in _shard_benchmark(benchmark, config)]
    )
    line_words = F.when(~F.col("whole"), F.col("n_words"))
    order_by = [
        F.desc("whole"),
        line_words.desc(),
        F.desc("similarity"),
        "first_word",
        "n_words",
    ]
    best_matches = top_n_per_key(matches, [*DOC_KEY, "item_id"], order_by, 1, "rank")
    sorted_leaks = F.sort_array(F.collect_list(F.struct(*Leak._fields)))
    leaks = best_matches.groupBy(*DOC_KEY).agg(sorted_leaks.alias("leaks"))
    return join_on_doc_key(docs.select("doc_id", "text"), leaks).select(
        "row.doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_leaks` would flag, preserving all columns."""
    *earlier_shards, last_shard = _shard_benchmark(benchmark, config)
    for items in earlier_shards:
        docs = staged(_filter_uncontaminated(docs, items, config))
    return _filter_uncontaminated(docs, last_shard, config)


def _filter_uncontaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    shard = _BenchmarkShard(items.collect(), config)

    def is_clean(texts: pa.Array) -> pa.Array:
        return pa.array([not shard.leaks(text.as_py()) for text in texts], pa.bool_())

    return docs.filter(F.arrow_udf(is_clean, "boolean")("text"))


def _expand_benchmark_items(benchmark: DataFrame, max_line_items: int) -> DataFrame:
    """Return (`item_id`, `text`, `whole`) rows for each item and its non-boilerplate lines."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    line = F.explode(F.split("text", "\n")).alias("text")
    lines = (
        items.filter(F.col("text").contains("\n")).select("item_id", line).distinct()
    )
    boilerplate = (
        lines.groupBy("text")
        .count()
        .filter(F.col("count") > max_line_items)
        .select("text")
    )
    content_lines = lookup_join(
        lines, boilerplate, ["text"], "left_anti", spread_by="item_id"
    )
    return union_by_name(
        [
            items.withColumn("whole", F.lit(True)),
            content_lines.withColumn("whole", F.lit(False)),
        ]
    )


def _shard_benchmark(benchmark: DataFrame, config: LeakSearchConfig) -> list[DataFrame]:
    """Hash-partition the benchmark into shards measuring at most `shard_bytes` plus one item."""
    items = staged(_expand_benchmark_items(benchmark, config.max_line_items))
    item_bytes = F.octet_length("text")
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_size = shard_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_size <= config.shard_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * largest_size / config.shard_bytes)


def _scan(texts: DataFrame, items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    shard = _BenchmarkShard(items.collect(), config)

    def find_doc_leaks(doc: int, version: int, text: str | None) -> list[tuple]:
        return [(doc, version, *leak) for leak in shard.leaks(text)]

    return staged(
        map_rows(texts, find_doc_leaks, f"doc long, version long, {_LEAK_SCHEMA}")
    )
