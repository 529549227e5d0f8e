"""Mix sources by target weight, interleaved so that any contiguous range tracks those weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
The unit interval is divided among the sources in proportion to their block counts. Each slot in
the mix takes the next point of the van der Corput sequence and is assigned the next block of the
source whose subinterval contains that point. The sequence has low discrepancy, so after any number
of slots each source is within a logarithmic number of blocks of its target share.

Sizes are measured in words, split on ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    select_with_doc_key,
    let,
    words,
)
from trastienda.llm.tasks import staged
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import null_safe_join, lookup_join
from trastienda.operators.ordered import sum_preceding

_COPY_KEY = [*DOC_KEY, "origin", "copy"]
_EXPLODE_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `volume` times the corpus size, with at most `max_epochs` passes."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("*", "isnull(source) AS last", "1 AS one")
    )
    ranked = sum_preceding(sources, [], ["last", "source"], "one", "rank")
    weight = F.lit([float(weight) for weight in cycle])[F.col("rank") % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


class Mix:
    """A mix of `docs` (doc_id, text, source) sampled according to `weights` (source, weight).

    The word budget is allocated by weight, with each source capped at `max_epochs` times its size.
    Any excess is redistributed by weight, and is dropped only when all sources are capped. Each
    source contributes its target rounded to a whole word, so one of its documents may be truncated.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null and blank texts have size 0 and are never sampled. Duplicate rows are separate documents.
    The mix is deterministic for the same rows and settings, regardless of partitioning.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._docs = docs
        doc_sizes = select_with_doc_key(
            docs, "doc_id", "source", F.size(words("text")).cast("bigint").alias("size")
        )
        copy_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(
            F.count("*").alias("copies")
        )
        # Encode the source name as a non-null join key.
        source_key = F.expr("coalesce('=' || source, '')")
        self._copies = staged(
            _replicate_rows(copy_counts, "copies", "copy").withColumn(
                "origin", source_key
            )
        )
        self._sources = _compute_source_targets(self._copies, weights, settings)
        blocks = _build_shuffled_blocks(self._copies, self._sources, settings)
        # Without the hint, Spark would estimate one slot per source and broadcast the slots.
        slots = schedule_blocks(self._sources, settings.block_words).hint(
            "shuffle_hash"
        )
        self._pieces = staged(blocks.join(slots, ["origin", "block"]).drop("block"))

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per document."""
        sampled_words = self._pieces.groupBy(*_COPY_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        targets = self._sources.select("origin", "source_size", "target")
        with_targets = lookup_join(
            self._copies, targets, ["origin"], "inner", spread_by="version"
        )
        doc_usage = with_targets.join(sampled_words, _COPY_KEY, "left").fillna(
            {"taken": 0}
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self) -> DataFrame:
        """Return the mix as one row per document chunk, to be read in `slot`, `offset` order.

        The other columns are `doc_id`, `source`, `epoch`, `first_word`, `n_words` and the chunk's
        `text`. A document's chunks within one epoch concatenate to its text, including whitespace.
        """
        chunk_struct = F.struct("slot", "offset", "epoch", "first_word", "n_words")
        # Aggregate each copy of a row separately to bound each list to one document's chunks.
        doc_chunks = self._pieces.groupBy(*_COPY_KEY).agg(
            F.collect_list(chunk_struct).alias("pieces")
        )
        distinct_docs = first_per_key(
            select_with_doc_key(self._docs, "doc_id", "text"), DOC_KEY, ["doc_id"]
        )
        source = F.expr("substr(nullif(origin, ''), 2) AS source")

        def extract_chunks(tokens: Column) -> Column:
            def with_text(chunk: Column) -> Column:
                chunk_tokens = F.slice(
                    tokens, chunk["first_word"] + 1, chunk["n_words"]
                )
                return chunk.withField("text", F.array_join(chunk_tokens, ""))

            return F.transform("pieces", with_text)

        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(rf"\s*{WORD_PATTERN}\s*"), 0
        )
        return distinct_docs.join(doc_chunks, DOC_KEY).select(
            "doc_id", source, F.inline(let(words_with_whitespace, extract_chunks))
        )


def _replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbered from 0 in `index_col`.

    Large counts are split across tasks.
    """
    chunk_starts = F.expr(
        f"explode(sequence(0L, {count_col} - 1, {_EXPLODE_CHUNK_SIZE}))"
    )
    chunks = df.filter(F.col(count_col) > 0).withColumn(index_col, chunk_starts)
    last_index = F.least(F.col(index_col) + _EXPLODE_CHUNK_SIZE, F.col(count_col)) - 1
    return chunks.repartition(*chunks.columns).withColumn(
        index_col, F.explode(F.sequence(index_col, last_index))
    )


def _compute_source_targets(
    copies: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return `origin`, `source_size`, `target` and `quota` (the rounded target) per source."""
    source_sizes = copies.groupBy("origin", "source").agg(
        F.sum("size").alias("source_size")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weighted = null_safe_join(source_sizes, positive_weights, ["source"], "left")
    sources = staged(
        weighted.withColumn("weight", F.zeroifnull("weight").cast("double"))
    )

    capacity = F.col("source_size") * settings.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * settings.volume - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        new_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            break
        words_per_weight = new_words_per_weight

    target = F.least(capacity, F.col("weight") * words_per_weight)
    quota = F.round(target).cast("bigint")
    return sources.select(
        "origin", "source_size", target.alias("target"), quota.alias("quota")
    )


def _build_shuffled_blocks(
    copies: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Pack each source's shuffled documents into blocks up to its quota, one row per chunk."""
    quotas = sources.filter("quota > 0").drop("target")
    with_quota = lookup_join(
        copies.filter("size > 0"), quotas, ["origin"], "inner", "version"
    )
    epochs = F.expr("explode(sequence(0, int((quota - 1) DIV source_size)))").alias(
        "epoch"
    )
    doc_epochs = with_quota.select(*_COPY_KEY, "size", "quota", epochs)
    doc_epochs = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(settings.seed), "epoch", *_COPY_KEY)
    )
    with_offsets = sum_preceding(
        doc_epochs, ["origin"], ["epoch", "lot", *DOC_KEY, "copy"], "size", "start"
    )

    block_words = settings.block_words
    sampled = with_offsets.filter("start < quota").withColumn(
        "end", F.expr("least(start + size, quota)")
    )
    blocks = F.expr(
        f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
    )
    block_start = F.col("block") * block_words
    chunk_start = F.greatest("start", block_start)
    return sampled.withColumn("block", blocks).select(
        *_COPY_KEY,
        "epoch",
        "block",
        (chunk_start - block_start).cast("int").alias("offset"),
        (chunk_start - F.col("start")).cast("int").alias("first_word"),
        (F.least("end", block_start + block_words) - chunk_start)
        .cast("int")
        .alias("n_words"),
    )


def schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign an `origin` and `block` to each `slot`, given each source's `origin` and word `quota`.

    The first 2^k van der Corput points, scaled by 2^k, are the bit-reversed integers below 2^k.
    Each source is assigned one point per block, and unassigned points are skipped. Every source
    therefore gets its exact block count, and slot ranks can be computed arithmetically.
    """
    block_counts = sources.selectExpr(
        "origin", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    n_slots = block_counts.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(n_slots - 1, 1).bit_length()
    source_ranges = sum_preceding(block_counts, [], ["origin"], "blocks", "low")
    points = _replicate_rows(source_ranges, "blocks", "nth").withColumn(
        "point", F.col("low") + F.col("nth")
    )

    def count_preceding_points(limit: str) -> Column:
        """Count the points below `limit` that precede `point` in the sequence.

        Those that first differ from `point` at its set bit b form a progression with step 2^(b+1).
        """
        step = "shiftleft(2L, b)"
        first = "(point & (shiftleft(1L, b) - 1))"
        count = f"getbit(point, b) * (({limit} - {first} + {step} - 1) DIV {step})"
        return F.expr(
            f"aggregate(sequence(0, {n_bits - 1}), 0L, (total, b) -> total + {count})"
        )

    rank_in_source = count_preceding_points("low + blocks") - count_preceding_points(
        "low"
    )
    slot = count_preceding_points(f"{n_slots}L")
    return points.select(slot.alias("slot"), "origin", rank_in_source.alias("block"))
