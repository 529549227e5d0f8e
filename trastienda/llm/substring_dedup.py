"""Exact substring deduplication: remove every long passage that is repeated in the corpus.

A substring is a duplicate if it is a common prefix of two adjacent suffixes in the corpus's suffix
order (Lee et al., "Deduplicating training data makes language models better", ACL 2022). That
order is built from a prefix-free parse, and only where it can affect the result:

1. Parse all texts and count each phrase in the dictionary. A substring that contains a whole phrase
   with a count of one must be unique, which rules out nearly all non-duplicate text.
2. For each phrase in which remaining candidates start, extract a *context*: the phrase and the
   parse after it, up to the minimum duplicate length. Identical contexts are merged.
3. Bucket contexts by the trigger that ends their phrase. Within each bucket, combine the suffix
   orders of the dictionary and the parse to get the suffix order of the corpus.
4. For suffixes with no trigger in range or in oversized buckets, fall back to counting 128-bit
   digests of their prefixes. This bounds every task's group size without skipping any suffix.

Steps 3 and 4 return the *unique* substrings. Each has a single location, so results never need to
be joined back to all occurrences of a frequent passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from trastienda.llm.documents import DOC_KEY, select_with_doc_key
from trastienda.llm.hashing import hash_items, signed
from trastienda.llm.phrases import (
    PhraseParser,
    coverage_mask,
    find_unique_suffixes,
    runs,
)
from trastienda.llm.tasks import map_buckets, map_rows, staged
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join

_RANGES_SCHEMA = "doc long, version long, start long, end long"
_CONTEXTS_SCHEMA = (
    "doc long, version long, start long, end long, bucket long, cut int, context binary"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, max_bucket: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, `spans` (the maximal removed
    ranges as `start` and exclusive `end`) and `kept`. Texts are processed as UTF-8, and `kept` is
    binary because a removal may split a character. All occurrences are removed, including the
    first. They may overlap or be in the same text, but never cross text boundaries. `max_bucket`
    limits memory per task and does not affect the result.

    Null text is treated as empty, and texts shorter than `min_length` are unchanged. Ids do not
    affect matching, so they may be null or non-unique; duplicate rows count as extra occurrences.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    parser = PhraseParser(min_length)
    texts = select_with_doc_key(
        docs, "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    long_texts = texts.filter(F.length("text") >= min_length).drop("doc_id")

    annotated = long_texts.join(
        _find_duplicate_phrases(long_texts, parser), DOC_KEY, "left"
    )
    contexts = staged(
        map_rows(annotated, partial(_extract_contexts, parser), _CONTEXTS_SCHEMA)
    )
    candidate_ranges = _group_ranges_by_document(contexts, "suspected")
    unique_ranges = _group_ranges_by_document(
        _find_unique_starts(contexts, min_length, max_bucket), "cleared"
    )
    doc_ranges = staged(candidate_ranges.join(unique_ranges, DOC_KEY, "left"))

    with_ranges = texts.join(doc_ranges, DOC_KEY, "left").drop(*DOC_KEY)
    return map_rows(
        with_ranges, partial(_remove_duplicate_spans, min_length), _RESULT_SCHEMA
    )


def _find_duplicate_phrases(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return the indices of each document's phrases that occur more than once in the corpus.

    Hash collisions are harmless: they only add candidates.
    """

    def hash_phrases(doc: int, version: int, text: bytes) -> Iterator[tuple]:
        starts, ends = parser.phrases(text)
        phrases = [
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield doc, version, hash_items(phrases).view(np.int64)

    parsed = staged(
        map_rows(texts, hash_phrases, "doc long, version long, phrases array<long>")
    )
    occurrences = parsed.select(
        *DOC_KEY, F.posexplode("phrases").alias("nth", "phrase")
    )
    repeated = staged(
        occurrences.groupBy("phrase").count().filter("count > 1").select("phrase")
    )
    duplicates = lookup_join(
        occurrences, repeated, ["phrase"], "left_semi", spread_by="version"
    )
    return staged(
        duplicates.groupBy(*DOC_KEY).agg(F.collect_set("nth").alias("repeated"))
    )


def _extract_contexts(
    parser: PhraseParser,
    doc: int,
    version: int,
    text: bytes,
    repeated: list[int] | None,
) -> Iterator[tuple]:
    """Yield a context for each run of candidate duplicates that start in the same phrase.

    `cut` is the offset of the next phrase within the context, and `bucket` is the hash of its
    trigger. Both are null for substrings that end before that trigger does.
    """
    length = parser.min_length
    starts, ends = parser.phrases(text)
    # The first and last phrases have a text boundary in place of a trigger, so they cannot
    # establish uniqueness.
    is_unique = ends - starts <= length
    is_unique[[0, -1, *(repeated or [])]] = False
    # Candidates contain no whole unique phrase: they start after one begins and end before the
    # next one ends.
    lows = np.append(0, starts[is_unique] + 1)
    highs = np.append(ends[is_unique] - length, len(text) - length + 1)

    def emit_context(low: int, high: int, cut: int | None) -> Iterator[tuple]:
        if low < high:
            bucket = cut and signed(
                xxh3_64_intdigest(text[cut : cut + parser.trigger_length])
            )
            yield doc, version, low, high, bucket, cut and cut - low, text[
                low : high + length - 1
            ]

    lookahead = length - parser.trigger_length
    for low, high in zip(lows[lows < highs].tolist(), highs[lows < highs].tolist()):
        first, last = starts.searchsorted([low + 1, high + lookahead])
        for cut in starts[first:last].tolist():
            bucketed_start = min(max(low, cut - lookahead), high)
            yield from emit_context(low, bucketed_start, None)
            yield from emit_context(bucketed_start, min(cut, high), cut)
            low = cut
        yield from emit_context(low, high, None)


def _find_unique_starts(
    contexts: DataFrame, min_length: int, max_bucket: int
) -> DataFrame:
    """Return the ranges of start offsets in `contexts` whose substrings occur once in the corpus."""
    with_copies = contexts.withColumn("copies", F.lit(1))
    distinct = staged(_aggregate_copies(with_copies, ["bucket", "cut", "context"]))
    bucketed = distinct.filter(F.isnotnull("bucket"))
    bucket_sizes = bucketed.groupBy("bucket").count()
    oversized = staged(
        bucket_sizes.filter(F.col("count") > max_bucket).select("bucket")
    )

    sortable = lookup_join(
        bucketed, oversized, ["bucket"], "left_anti", spread_by="version"
    )
    unique_ranges = map_buckets(
        sortable, partial(_find_unique_ranges, min_length), _RANGES_SCHEMA
    )

    skewed = lookup_join(
        bucketed, oversized, ["bucket"], "left_semi", spread_by="version"
    )
    fallback = union_by_name([distinct.filter(F.isnull("bucket")), skewed])
    digests = map_rows(
        fallback.select(*DOC_KEY, "start", "copies", "context"),
        partial(_hash_substrings, min_length),
        "doc long, version long, start long, copies long, digest binary",
    )
    unique_digests = _aggregate_copies(digests, ["digest"]).filter("copies = 1")
    return union_by_name(
        [
            unique_ranges,
            unique_digests.selectExpr(*DOC_KEY, "start", "start + 1 AS end"),
        ]
    )


def _aggregate_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum `copies` by `keys` and keep a location, which is only meaningful if the sum is one."""
    location_aggs = (F.min(column).alias(column) for column in [*DOC_KEY, "start"])
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _find_unique_ranges(min_length: int, contexts: pa.Table) -> tuple[np.ndarray, ...]:
    doc, version, start, cut, copies = (
        contexts[name].to_numpy() for name in [*DOC_KEY, "start", "cut", "copies"]
    )
    texts = contexts["context"].to_pylist()
    n_starts = np.fromiter(map(len, texts), np.int64) - min_length + 1
    is_unique = (
        find_unique_suffixes(texts, cut, n_starts, min_length) & (copies == 1)[:, None]
    )
    row, low, high = runs(is_unique)
    return doc[row], version[row], start[row] + low, start[row] + high


def _hash_substrings(
    min_length: int, doc: int, version: int, start: int, copies: int, context: bytes
) -> Iterator[tuple]:
    offsets = range(len(context) - min_length + 1)
    digests = [
        xxh3_128_digest(context[offset : offset + min_length]) for offset in offsets
    ]
    offset_by_digest = dict(zip(digests, offsets))
    for digest, count in Counter(digests).items():
        yield doc, version, start + offset_by_digest[digest], copies * count, digest


def _group_ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    bounds = F.flatten(F.collect_set(F.array("start", "end")))
    return ranges.groupBy(*DOC_KEY).agg(bounds.alias(output_col))


def _remove_duplicate_spans(
    min_length: int,
    doc_id: int | None,
    text: bytes,
    suspected: list[int] | None,
    cleared: list[int] | None,
) -> Iterator[tuple]:
    if not suspected:
        yield doc_id, len(text), 0, [], text
        return

    def to_mask(bounds: list[int]) -> np.ndarray:
        return coverage_mask(len(text), *np.array(bounds, np.int64).reshape(-1, 2).T)

    run_starts, run_ends = runs(to_mask(suspected) & ~to_mask(cleared or []))
    removal_mask = coverage_mask(len(text), run_starts, run_ends + min_length - 1)
    spans = list(zip(*(bound.tolist() for bound in runs(removal_mask))))
    deduped_text = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
    yield doc_id, len(text), len(text) - len(deduped_text), spans, deduped_text
