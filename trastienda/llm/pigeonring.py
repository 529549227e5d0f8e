"""A Hamming-distance self-join of 64-bit fingerprints using the pigeonring principle.

Split the bits into a ring of `m` segments. If two fingerprints differ in at most `d` bits, there is
a segment from which every chain of `l` consecutive segments differs in at most `l * d / m` bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", VLDB 2018).

With `m = d + 1`, such a chain starts at an identical segment, which serves as the bucket key for
the shuffle. Longer chains then prune a bucket's candidates before the full distance is computed.
An oversized bucket is the same problem over fewer bits, so it is split with a new ring over the
bits that vary within it. This repeats until all buckets are small, regardless of data size or skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.documents import let
from trastienda.llm.hashing import signed
from trastienda.llm.tasks import map_buckets, staged
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join


def find_hamming_edges(df: DataFrame, max_distance: int, max_bucket: int) -> DataFrame:
    """Return edges (`a`, `b`) between values of the long column `fingerprint`.

    The edges give the same connected components as all pairs within `max_distance` bits, but each
    bucket emits at most one edge per member. No bucket exceeds `max_bucket` distinct fingerprints.
    """
    # An oversized bucket must vary in more than `max_distance` bits, so that no segment is empty.
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError("max_bucket must be at least 2 ** max_distance")
    n_segments = max_distance + 1
    ring = [
        sum(1 << b for b in range(64) if b * n_segments // 64 == n)
        for n in range(n_segments)
    ]
    initial_columns = {
        "bucket": F.lit(0),
        "ring": F.lit(list(map(signed, ring))).cast("array<long>"),
    }
    pending = df.select("fingerprint").distinct().withColumns(initial_columns)

    completed = []
    while True:
        members = staged(_explode_ring_rotations(pending))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = staged(bucket_stats.filter(F.col("size") > max_bucket).drop("size"))
        if oversized.isEmpty():
            break
        completed.append(
            lookup_join(members, oversized, ["bucket"], "left_anti", "fingerprint")
        )
        rings = oversized.select(
            "bucket", _split_mask(F.col("varying"), n_segments).alias("ring")
        )
        pending = lookup_join(
            members.drop("chain"), rings, ["bucket"], "inner", "fingerprint"
        )

    build_edges = partial(_spanning_edges, max_distance=max_distance)
    return map_buckets(
        union_by_name([*completed, members]), build_edges, "a long, b long"
    )


def _split_mask(mask: Column, n_segments: int) -> Column:
    """Split the set bits of `mask`, in order, into an array of `n_segments` evenly sized masks."""

    def split_bits(bits: Column) -> Column:
        def build_segment_mask(segment_index: int) -> Column:
            segment_bits = F.filter(
                bits,
                lambda _, i: F.floor(i * n_segments / F.size(bits)) == segment_index,
            )
            return F.aggregate(
                segment_bits, F.expr("0L"), lambda acc, bit: acc.bitwiseOR(bit)
            )

        return F.array(*map(build_segment_mask, range(n_segments)))

    all_bits = F.expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    return let(F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0), split_bits)


def _explode_ring_rotations(pending: DataFrame) -> DataFrame:
    """Emit one row per starting segment, with the ring rotated to begin at that segment."""
    exploded = pending.select("*", F.posexplode("ring").alias("start", "segment"))
    return exploded.selectExpr(
        "fingerprint",
        "xxhash64(bucket, start, fingerprint & segment) AS bucket",
        "slice(concat(ring, ring), start + 1, size(ring)) AS chain",
    )


def _spanning_edges(
    members: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each member to the smallest fingerprint in its connected component within the bucket."""
    members = members.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")])
    buckets = members["bucket"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy()
    chains = (
        members["chain"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(fingerprints), -1)
    )
    prefix_masks = np.bitwise_or.accumulate(chains.view(np.uint64), axis=1)

    roots = np.arange(len(fingerprints))
    left = np.flatnonzero(buckets[1:] == buckets[:-1])
    offset = 1
    bucket_ends = buckets.searchsorted(buckets, "right")
    while len(left):
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matched = left[
            _verify_candidate_pairs(diff_bits, prefix_masks[left], max_distance)
        ]
        _union_sets(roots, matched, matched + offset)
        offset += 1
        left = left[left + offset < bucket_ends[left]]
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return fingerprints[roots[non_roots]], fingerprints[non_roots]


def _verify_candidate_pairs(
    diff_bits: np.ndarray, prefix_masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of the pairs that pass every chain filter and the full distance check."""
    n_segments = prefix_masks.shape[1]
    candidates = np.arange(len(diff_bits))
    for length in range(2, n_segments):
        chain_distances = np.bitwise_count(
            diff_bits[candidates] & prefix_masks[candidates, length - 1]
        )
        candidates = candidates[chain_distances <= length * max_distance // n_segments]
    return candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (`a`, `b`) pair in place. Every entry of `roots` points to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        endpoint_roots = roots[a[is_disjoint]], roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
