"""Detect credentials in documents with regexes and randomness tests, using only Spark SQL.

Regexes match the well-known formats. In addition, every long token is a candidate secret unless
statistical tests reject its randomness. With millions of candidates, some real secrets would be
rejected by chance, so the Benjamini-Hochberg procedure sets the significance threshold. It runs
over the whole corpus, stratified by encoding and log2 of token length, because test power and the
proportion of ordinary words vary widely between strata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.documents import DOC_KEY, select_with_doc_key, let
from trastienda.llm.randomness import with_randomness_p_value
from trastienda.llm.tasks import staged
from trastienda.operators.dedup import first_per_key
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. Matches are leftmost and non-overlapping.

    Capture group `group` must end the match, and is a secret if at least `min_length` long.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
SECRET_KINDS = [*(pattern.kind for pattern in PATTERNS), RANDOM_KIND]

# P-values are rounded up into log-scale bins, with this many per decade, down to 1e-30.
_BINS_PER_DECADE = 20
_MAX_BIN = 30 * _BINS_PER_DECADE
_STRATUM_COLUMNS = ["encoding", "length_class"]
_MATCHES_SCHEMA = "array<struct<token string, gap long, secret_length long>>"


def scan_secrets(
    docs: DataFrame,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.01,
    whole_matches: bool = False,
) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (`kind`, `start`, `end`), for each row of `docs`.

    A span covers either the secret in a `PATTERNS` match or, for kind `random`, a run of at least
    `min_token_length` letters, digits and `+/_-` that passes the randomness tests for its encoding.
    `false_discovery_rate` approximately bounds the expected fraction of truly random tokens among
    those rejected as non-random. Offsets are zero-based code points with exclusive ends. Spans of
    different kinds may overlap; they are sorted by start, then in `SECRET_KINDS` order. With
    `whole_matches`, a span covers the full match, so an assignment starts at its name rather than
    its value.

    Null and empty texts have no spans. Tokens are deduplicated before computing the statistics.
    Ids may be null or non-unique, and duplicate input rows produce identical output rows.
    """
    if min_token_length < 2:
        raise ValueError("min_token_length must be at least 2")
    patterns = [
        *PATTERNS,
        SecretPattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_token_length},}}"),
    ]
    text = F.coalesce("text", F.lit(""))
    scans = F.array(*(_scan(text, pattern) for pattern in patterns))
    scanned = staged(select_with_doc_key(docs, "doc_id", scans.alias("scans")))

    matches = staged(_locate_matches(scanned, whole_matches))
    is_candidate = F.col("rank") == SECRET_KINDS.index(RANDOM_KIND)
    candidates = matches.filter(is_candidate)
    random_tokens = _filter_random_tokens(
        candidates.select("token").distinct(), false_discovery_rate
    )
    flagged = lookup_join(
        candidates, random_tokens, ["token"], "left_semi", spread_by="version"
    )
    findings = union_by_name([matches.filter(~is_candidate), flagged])

    def resolve_kind(span: Column) -> Column:
        kind = F.lit(SECRET_KINDS)[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rank", "end")))
    spans = findings.groupBy(*DOC_KEY).agg(
        F.transform(sorted_spans, resolve_kind).alias("spans")
    )
    joined = scanned.join(spans, DOC_KEY, "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _scan(text: Column, pattern: SecretPattern) -> Column:
    """Return each match's `token`, `gap` from the previous match, and `secret_length`.

    `secret_length` is null if the secret is shorter than `pattern.min_length`.
    """
    regex = F.lit(pattern.regex)

    def build_matches(tokens: Column) -> Column:
        gaps = F.transform(
            F.slice(F.split(text, pattern.regex), 1, F.size(tokens)), F.length
        )
        groups = (
            F.regexp_extract_all(text, regex, pattern.group)
            if pattern.group
            else tokens
        )
        lengths = F.transform(groups, F.length)
        valid_lengths = F.transform(
            lengths, lambda n: F.when(n >= pattern.min_length, n)
        )
        return F.when(
            F.size(tokens) > 0,
            F.arrays_zip(tokens, gaps, valid_lengths).cast(_MATCHES_SCHEMA),
        )

    return let(F.regexp_extract_all(text, regex, 0), build_matches)


def _locate_matches(scanned: DataFrame, whole_matches: bool) -> DataFrame:
    """Return `DOC_KEY`, pattern `rank`, `token`, `start` and `end` for each long enough match."""
    matched_docs = first_per_key(
        scanned.filter(F.exists("scans", F.isnotnull)), DOC_KEY, ["doc_id"]
    )
    by_pattern = matched_docs.select(
        *DOC_KEY, F.posexplode("scans").alias("rank", "scan")
    )
    matches = by_pattern.select(
        *DOC_KEY, "rank", F.posexplode("scan").alias("nth", "match")
    )
    running_window = Window.partitionBy(*DOC_KEY, "rank").orderBy("nth")
    end = F.sum(F.col("match.gap") + F.length("match.token")).over(running_window)
    valid_matches = matches.withColumn("end", end).filter(
        F.isnotnull("match.secret_length")
    )
    length = F.length("match.token") if whole_matches else F.col("match.secret_length")
    start = (F.col("end") - length).alias("start")
    return valid_matches.select(*DOC_KEY, "rank", "match.token", start, "end")


def _filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Filter distinct tokens to those that Benjamini-Hochberg does not reject as non-random."""
    p_bin = F.floor(-F.log10("p_value") * _BINS_PER_DECADE)
    binned = staged(
        with_randomness_p_value(tokens).select(
            "token",
            "encoding",
            F.floor(F.log2(F.length("token"))).alias("length_class"),
            F.least(p_bin, F.lit(_MAX_BIN)).alias("step"),
        )
    )
    # Bins and strata do not grow with the corpus: there are at most 31 length classes per encoding.
    stratum = Window.partitionBy(*_STRATUM_COLUMNS)
    ecdf = F.sum("count").over(stratum.orderBy(F.desc("step"))) / F.sum("count").over(
        stratum
    )
    significant = (
        F.pow(10, -F.col("step") / _BINS_PER_DECADE) <= false_discovery_rate * ecdf
    )
    bins = (
        binned.groupBy(*_STRATUM_COLUMNS, "step")
        .count()
        .withColumn("significant", significant)
    )
    thresholds = (
        bins.filter("significant")
        .groupBy(*_STRATUM_COLUMNS)
        .agg(F.min("step").alias("bar"))
    )
    with_threshold = binned.join(F.broadcast(thresholds), _STRATUM_COLUMNS, "left")
    return with_threshold.filter("bar IS NULL OR step < bar").select("token")
