"""Filter documents by heuristic rules and similarity to trusted text, using only Spark SQL.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from the
trusted texts and another from the full raw corpus. A document's score is their mean log ratio over
its n-grams (the per-n-gram importance weight of Xie et al., "Data selection for language models via
importance resampling", NeurIPS 2023). A threshold replaces the paper's resampling step.

A small trusted sample misestimates how common each language or topic is, so good text from an
underrepresented one scores low. The threshold is therefore cross-validated on the trusted texts,
each scored with its own fold held out, and is lowered if it would reject too many of them.
"""

from __future__ import annotations

import math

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

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_WINDOW_SIZE = 5

# Additive smoothing for both multinomials: pseudocounts per bucket, at the trusted sample's scale.
_SMOOTHING = 5.0
# Log ratios are summed as fixed-point integers, so scores do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_NUM_FOLDS = 8


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = -0.1,
    buckets: int = 2**16,
    max_trusted_loss: float = 0.005,
) -> DataFrame:
    """Apply the quality rules to each row of `docs` and score it against the `text` of `trusted`.

    Returns `doc_id`, the counts from `text_statistics`, `base_failed` (fewer than `MIN_WORDS`
    words, or more than `MAX_REPEAT_PERCENT` of them in repeated 5-grams), `kept` (not failed, and
    `log_ratio` at or above the threshold) and `log_ratio`, in nats per n-gram. Text similar to the
    trusted text scores slightly above zero. The threshold is `min_log_ratio`, lowered as needed to
    reject at most a `max_trusted_loss` fraction of the trusted texts in cross-validation.

    A null text is treated as empty: it fails, and its `log_ratio` is null. If `trusted` has no
    words, every log ratio is 0. Ids may be null or non-unique. Duplicate rows are all counted and
    produce identical output rows.
    """
    text_hash = F.xxhash64("text")
    trusted = trusted.select(
        text_hash.alias("lot"),
        F.pmod(text_hash, F.lit(_NUM_FOLDS)).alias("fold"),
        "text",
    )
    # Safe to broadcast: the model has at most `buckets` rows.
    model = F.broadcast(_compute_log_ratios(docs, trusted, buckets))
    trusted_ngrams = _explode_hashed_ngrams(trusted, buckets).join(model, "bucket")
    threshold = min(min_log_ratio, _held_out_quantile(trusted_ngrams, max_trusted_loss))
    ngrams = _explode_hashed_ngrams(select_with_doc_key(docs, "text"), buckets).join(
        model, "bucket"
    )
    scores = ngrams.groupBy(*DOC_KEY).agg(
        _mean_log_ratio(F.col("units")).alias("log_ratio")
    )

    doc_stats = select_with_doc_key(
        docs, "doc_id", F.inline(F.array(text_statistics("text")))
    )
    n_words = F.col("n_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return doc_stats.join(scores, DOC_KEY, "left").select(
        *doc_stats.columns[len(DOC_KEY) :],
        fails_rules.alias("base_failed"),
        (~fails_rules & (F.col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of five counts for a text, with words split on ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a
    5-gram that occurs more than once in the text, including its first occurrence).
    """
    text_or_empty = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(
        F.split(text_or_empty, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_counts(all_words: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text_or_empty, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_ngram_words(all_words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(words(text_or_empty), compute_counts)


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Count the words in duplicate windows, sorting the windows only if two share a hash."""

    def count_from_hashes(hashes: Column) -> Column:
        def build_entry(window_hash: Column, start: Column) -> Column:
            window = F.slice(all_words, start + 1, _WINDOW_SIZE)
            return F.struct(
                window_hash.alias("hash"), window.alias("words"), start.alias("start")
            )

        starts = let(
            F.sort_array(F.transform(hashes, build_entry)),
            _find_duplicate_window_starts,
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    return let(let(F.transform(all_words, F.crc32), _window_hashes), count_from_hashes)


def _window_hashes(singles: Column) -> Column:
    """Combine the unigram hashes in `singles` into 5-gram hashes, via bigrams and 4-grams."""

    def combine_hashes(
        prefix_hashes: Column, width: int, suffix_hashes: Column
    ) -> Column:
        shifted = F.slice(suffix_hashes, width + 1, F.size(suffix_hashes))
        return F.zip_with(
            prefix_hashes, shifted, lambda a, b: F.shiftleft(b, 7 * width).bitwiseXOR(a)
        )

    four_grams = let(
        combine_hashes(singles, 1, singles),
        lambda bigrams: combine_hashes(bigrams, 2, bigrams),
    )
    return F.slice(
        combine_hashes(four_grams, 4, singles),
        1,
        F.greatest(F.size(singles) - 4, F.lit(0)),
    )


def _find_duplicate_window_starts(entries: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = F.get(entries, i - 1)
        next_entry = F.get(entries, i + 1)
        return (entry["words"] == prev_entry["words"]) | (
            entry["words"] == next_entry["words"]
        )

    return F.sort_array(F.filter(entries, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_SIZE))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda total, n: total + n
    )


def _explode_hashed_ngrams(texts: DataFrame, buckets: int) -> DataFrame:
    """Emit one row per unigram and bigram, replacing `text` with the n-gram's hash `bucket`."""
    other_cols = [name for name in texts.columns if name != "text"]
    # Avoid higher-order functions here: they would disable whole-stage code generation.
    tokenized = texts.select(*other_cols, words("text").alias("word"))
    shifted = tokenized.withColumn("next", F.expr("slice(word, 2, size(word))"))
    word_pairs = shifted.select(
        *other_cols, F.inline_outer(F.arrays_zip("word", "next"))
    )
    unigram_hash = F.when(F.isnotnull("word"), F.xxhash64("word"))
    bigram_hash = F.when(F.isnotnull("next"), F.xxhash64("word", "next"))
    hashes = F.stack(F.lit(2), unigram_hash, bigram_hash).alias("hash")
    hashed = word_pairs.select(*other_cols, hashes).filter(F.isnotnull("hash"))
    return hashed.select(*other_cols, F.pmod("hash", F.lit(buckets)).alias("bucket"))


def _compute_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """Compute each observed `bucket`'s trusted-to-raw log probability ratio in fixed-point `units`.

    The `without_fold` array holds the same ratio with each `fold` of the trusted texts held out.
    """
    fold_cols = [f"fold_{n}" for n in range(_NUM_FOLDS)]
    fold_counts = (
        F.count_if(F.col("fold") == n).alias(name) for n, name in enumerate(fold_cols)
    )
    raw_by_bucket = _explode_hashed_ngrams(docs.select("text"), buckets).groupBy(
        "bucket"
    )
    trusted_by_bucket = _explode_hashed_ngrams(trusted, buckets).groupBy("bucket")
    joined = raw_by_bucket.agg(F.count("*").alias("raw")).join(
        trusted_by_bucket.agg(*fold_counts), "bucket", "full"
    )
    counts = staged(joined.fillna(0))

    def compute_log_ratio(sample_count: Column, scale: float | None) -> Column:
        ratio = (sample_count + _SMOOTHING) / (
            F.col("raw") * (scale or 0.0) + _SMOOTHING
        )
        return F.round(F.log(ratio) * _FIXED_POINT_SCALE).cast("bigint")

    trusted_count = sum(map(F.col, fold_cols))
    sample_counts = [
        trusted_count,
        *(trusted_count - F.col(name) for name in fold_cols),
    ]
    scales = counts.agg(
        *(
            F.try_divide(F.sum(sample_count), F.sum("raw"))
            for sample_count in sample_counts
        )
    ).first()
    full_ratio, *held_out_ratios = map(compute_log_ratio, sample_counts, scales)
    return counts.select(
        "bucket",
        full_ratio.alias("units"),
        F.array(*held_out_ratios).alias("without_fold"),
    )


def _mean_log_ratio(scaled_log_ratio: Column) -> Column:
    return F.sum(scaled_log_ratio) / F.count("*") / _FIXED_POINT_SCALE


def _held_out_quantile(trusted_ngrams: DataFrame, fraction: float) -> float:
    """Return the `fraction` quantile of held-out scores of distinct trusted texts (inf if none)."""
    score = _mean_log_ratio(F.expr("without_fold[int(fold)]"))
    # Round scores down to limit their cardinality, so the exact percentile uses bounded memory.
    scores = trusted_ngrams.groupBy("lot").agg(
        (F.floor(score * 1000) / 1000).alias("score")
    )
    quantile = scores.agg(F.percentile("score", fraction)).first()[0]
    return math.inf if quantile is None else quantile
