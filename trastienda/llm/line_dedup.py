"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within `d` word edits become equal when at most `d` words are deleted from each, so a
self-join on the hashes of all deletion variants finds them (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007). Three lossless optimizations keep that join small:

- Exact duplicates are removed first, keeping the earliest occurrence.
- `d` edits leave one of a line's `d + 1` segments unchanged. A line that shares no segment with
  another line has no near duplicate, so no variants are generated for it.
- Lines that produce the same variant by deleting at the same positions are equivalent matches, so
  only the earliest is joined. A million instances of one template yield only a million pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from trastienda.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    select_with_doc_key,
    let,
    index_array,
    join_on_doc_key,
)
from trastienda.llm.hashing import GOLDEN_RATIO_64, hash_items, mix64, signed
from trastienda.llm.tasks import map_rows, staged
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join

_LINE_KEY = [*DOC_KEY, "line_no"]
_LINE_KEY_SCHEMA = "doc long, version long, line_no int"
_VARIANT_BATCH_SIZE = 1024


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 5) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, `n_lines`, `n_removed` and `text` per input row.

    Texts are split on line feeds and lines on ASCII whitespace. A line is removed if an earlier
    line, by `doc_id` and then position, has the same words. It is also removed if both have at
    least `min_words` words and are within `max_edits` word insertions, deletions or substitutions,
    even if the earlier line is itself removed. A line of n words has about n ** max_edits variants.

    Blank lines are always kept. A null text stays null and has no lines; a text with all its lines
    removed becomes empty. Null ids sort last, and texts that share an id are ordered by hash. Rows
    with the same id and text are treated as one document and produce identical output rows.
    """
    deduplicated = _with_deduplicated_lines(docs, max_edits, min_words)
    n_lines = F.zeroifnull(F.array_size(F.split("row.text", "\n")))
    return deduplicated.select(
        "row.doc_id",
        n_lines.cast("bigint").alias("n_lines"),
        (n_lines - F.zeroifnull(F.array_size("kept")))
        .cast("bigint")
        .alias("n_removed"),
        F.array_join("kept", "\n").alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` deduplicated as in `dedup_lines`."""
    deduplicated = _with_deduplicated_lines(docs, max_edits, min_words)
    row = F.col("row").withField("text", F.array_join("kept", "\n"))
    return deduplicated.select(row.alias("row")).select("row.*")


def _with_deduplicated_lines(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and below min_words")
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = select_with_doc_key(docs, "text").select(*DOC_KEY, exploded_lines)

    compute_signature = partial(
        _compute_line_signature, max_edits=max_edits, min_words=min_words
    )
    signatures = map_rows(
        lines,
        compute_signature,
        f"{_LINE_KEY_SCHEMA}, digest binary, pieces array<long>",
    )
    distinct_lines = staged(
        first_per_key(signatures, ["digest"], _LINE_KEY).drop("digest")
    )

    candidates = _extract_lines(docs, staged(_find_candidate_lines(distinct_lines)))
    near_duplicates = staged(_find_near_duplicate_lines(staged(candidates), max_edits))
    retained_lines = _collect_line_numbers(
        distinct_lines.join(near_duplicates, _LINE_KEY, "left_anti")
    )

    def filter_lines(all_lines: Column) -> Column:
        blank_line_nos = F.filter(
            index_array(F.array_size(all_lines)),
            lambda n: ~all_lines[n].rlike(WORD_PATTERN),
        )
        retained_line_nos = F.sort_array(
            F.concat(blank_line_nos, F.coalesce("line_nos", F.array()))
        )
        return F.when(
            all_lines.isNotNull(),
            F.transform(retained_line_nos, lambda n: all_lines[n]),
        )

    joined = join_on_doc_key(docs, staged(retained_lines))
    return joined.select(
        "row", let(F.split("row.text", "\n"), filter_lines).alias("kept")
    )


def _compute_line_signature(
    doc: int, version: int, line_no: int, line: str, max_edits: int, min_words: int
) -> Iterator[tuple]:
    if words := line.encode().split():
        segment_hashes = (
            _hash_segments(words, max_edits, min_words) if max_edits else []
        )
        yield doc, version, line_no, xxh3_128_digest(b" ".join(words)), segment_hashes


def _hash_segments(words: list[bytes], max_edits: int, min_words: int) -> list[int]:
    """Return segment hashes such that any two lines within `max_edits` share at least one.

    Either the last segment is unchanged, or one of the first `max_edits` segments is unchanged and
    shifted by fewer than `max_edits` words. The shorter line determines the segment size.
    """
    shorter_lengths = range(max(len(words) - max_edits, min_words), len(words) + 1)
    hashes = set()
    for size in {
        _quantize_length(length // (max_edits + 1)) for length in shorter_lengths
    }:
        hashes.add(xxh3_64_intdigest(b" ".join(words[-size:]), max_edits))
        for segment in range(max_edits):
            for start in range(
                max(segment * size - max_edits + 1, 0), segment * size + max_edits
            ):
                hashes.add(
                    xxh3_64_intdigest(b" ".join(words[start : start + size]), segment)
                )
    return list(map(signed, hashes))


def _quantize_length(size: int) -> int:
    """Round down to three significant bits, so lines of similar length usually share a size."""
    shift = max(size.bit_length() - 3, 0)
    return size >> shift << shift


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    segments = distinct_lines.select(*_LINE_KEY, F.explode("pieces").alias("piece"))
    return _collect_line_numbers(_filter_duplicate_keys(segments, "piece"))


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once."""
    duplicate_keys = staged(df.groupBy(key).count().filter("count > 1").select(key))
    return lookup_join(
        df, duplicate_keys.hint("shuffle_hash"), [key], "left_semi", spread_by="version"
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*DOC_KEY).agg(F.collect_set("line_no").alias("line_nos"))


def _extract_lines(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    def build_line_map(lines: Column) -> Column:
        return F.map_from_arrays(
            "line_nos", F.transform("line_nos", lambda n: lines[n])
        )

    texts = join_on_doc_key(docs, line_numbers, "inner")
    exploded_lines = F.explode(let(F.split("row.text", "\n"), build_line_map)).alias(
        "line_no", "line"
    )
    return texts.select(*DOC_KEY, exploded_lines).distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the distinct `lines` that are within `max_edits` of an earlier line."""
    schema = f"{_LINE_KEY_SCHEMA}, variant array<long>, gaps array<array<int>>"
    variant_batches = staged(
        map_rows(
            lines, partial(_generate_deletion_variants, max_edits=max_edits), schema
        )
    )
    variants = variant_batches.select(
        *_LINE_KEY, F.inline(F.arrays_zip("variant", "gaps"))
    )
    variants = staged(_filter_duplicate_keys(variants, "variant"))

    line_key = F.struct(*_LINE_KEY)
    earliest_matches = variants.groupBy(
        "variant", F.col("gaps").alias("partner_gaps")
    ).agg(F.min(line_key).alias("partner"))
    # Deletions from both lines at the same gap form a substitution, which counts as one edit.
    n_edits = F.size(F.array_union("gaps", "partner_gaps"))
    pairs = lookup_join(
        variants, earliest_matches, ["variant"], "inner", spread_by="version"
    )
    pairs = pairs.filter((F.col("partner") < line_key) & (n_edits <= max_edits))
    pairs = staged(pairs.select(*_LINE_KEY, "partner").distinct())

    partner_lines = lines.select(
        line_key.alias("partner"), F.col("line").alias("partner_line")
    )
    line_pairs = lookup_join(
        pairs, partner_lines, ["partner"], "inner", spread_by="version"
    )

    def verify_pair(
        doc: int, version: int, line_no: int, line: str, partner_line: str
    ) -> Iterator[tuple]:
        if within_edit_distance(
            line.encode().split(), partner_line.encode().split(), max_edits
        ):
            yield doc, version, line_no

    line_pairs = line_pairs.join(lines, _LINE_KEY).select(
        *_LINE_KEY, "line", "partner_line"
    )
    return map_rows(line_pairs, verify_pair, _LINE_KEY_SCHEMA)


def _generate_deletion_variants(
    doc: int, version: int, line_no: int, line: str, max_edits: int
) -> Iterator[tuple]:
    """Yield batches of hashes and gap positions for all deletions of up to `max_edits` words.

    A sequence's hash is the sum of its word hashes, each mixed with its position. Prefix sums for
    each possible left shift give a variant's hash in constant time.
    """
    hashes = hash_items(line.encode().split())
    positions = np.arange(len(hashes), dtype=np.uint64)
    prefix_sums = np.zeros((max_edits + 1, len(hashes) + 1), np.uint64)
    for shift in range(max_edits + 1):
        np.cumsum(
            mix64(hashes + (positions - np.uint64(shift)) * GOLDEN_RATIO_64),
            out=prefix_sums[shift, 1:],
        )

    for n_deleted in range(max_edits + 1):
        for batch in batched(
            combinations(range(len(hashes)), n_deleted), _VARIANT_BATCH_SIZE
        ):
            deletions = np.array(batch, np.int32).reshape(len(batch), n_deleted)
            variant_hashes = np.full(len(deletions), prefix_sums[n_deleted, -1])
            # Encode each gap as its position in the variant and the count of prior deletions there.
            gaps = (deletions - np.arange(n_deleted, dtype=np.int32)) * max_edits
            for i, deleted_positions in enumerate(deletions.T):
                variant_hashes += (
                    prefix_sums[i, deleted_positions]
                    - prefix_sums[i + 1, deleted_positions + 1]
                )
                if i:
                    is_adjacent = deleted_positions == deletions[:, i - 1] + 1
                    gaps[is_adjacent, i] = gaps[is_adjacent, i - 1] + 1
            yield doc, version, line_no, variant_hashes.view(np.int64), gaps.tolist()


def within_edit_distance(a: Sequence, b: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    first_mismatch = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if first_mismatch is None:
        return abs(len(a) - len(b)) <= max_edits
    edit_offsets = ((1, 1), (1, 0), (0, 1)) if max_edits else ()
    return any(
        within_edit_distance(
            a[first_mismatch + i :], b[first_mismatch + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )
