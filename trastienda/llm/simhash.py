"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trastienda.llm.documents import DOC_KEY, select_with_doc_key, join_on_doc_key
from trastienda.llm.hashing import unpack_bits, pack_bits, signed
from trastienda.llm.pigeonring import find_hamming_edges
from trastienda.llm.tasks import map_rows, staged
from trastienda.operators.components import connected_components
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join

# Matches the seed of Spark's xxhash64(), so that fingerprints can be reproduced in SQL.
_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Compute the unsigned SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace and joined by one space.
    Text shorter than `shingle_words` words forms a single shingle; text with no words returns zero.
    """
    words = (text or "").encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    return int(
        pack_bits(unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2)[
            0
        ]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 512,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. `max_bucket` limits the
    comparisons per task and does not affect the result.

    Null texts and texts with no words have fingerprint zero and are linked as usual. Null ids sort
    last, so `component_id` is null only if every id in the component is null. Duplicate input rows
    produce identical output rows.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_bucket)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    joined = lookup_join(
        members, component_ids, ["component"], "inner", spread_by="version"
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    return joined.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 512,
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, with all its columns."""
    members = _assign_components(docs, shingle_words, max_distance, max_bucket)
    canonical = first_per_key(members, ["component"], DOC_KEY).select(
        *DOC_KEY, "component"
    )
    return first_per_key(
        join_on_doc_key(docs, canonical, "inner"), DOC_KEY, ["component"]
    ).select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each document's key, id, fingerprint and connected `component` label."""

    def fingerprint_row(
        doc: int, version: int, doc_id: int | None, text: str | None
    ) -> list[tuple]:
        return [(doc, version, doc_id, signed(fingerprint(text, shingle_words)))]

    schema = "doc long, version long, doc_id long, fingerprint long"
    fingerprints = staged(
        map_rows(select_with_doc_key(docs, "doc_id", "text"), fingerprint_row, schema)
    )
    labels = connected_components(
        find_hamming_edges(fingerprints, max_distance, max_bucket)
    )
    labels = labels.withColumnRenamed("node", "fingerprint")
    labelled = lookup_join(
        fingerprints, labels, ["fingerprint"], "left", spread_by="version"
    )
    return staged(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
