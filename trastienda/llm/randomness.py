"""Statistical tests of whether a token is uniformly random over its encoding's alphabet."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.documents import let


@dataclass(frozen=True)
class Encoding:
    """A named alphabet. `needs_digit` excludes plain words that would otherwise match it."""

    name: str
    alphabet: str
    needs_digit: bool = False


# Ordered by increasing alphabet size; a token is assigned the first encoding that matches.
ENCODINGS = (
    Encoding("decimal", digits),
    Encoding("hex", digits + "abcdef", needs_digit=True),
    Encoding("hex", digits + "ABCDEF", needs_digit=True),
    Encoding("base32", "234567" + ascii_uppercase, needs_digit=True),
    Encoding("base36", digits + ascii_lowercase, needs_digit=True),
    Encoding("base36", digits + ascii_uppercase, needs_digit=True),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase),
    Encoding("base64", digits + ascii_uppercase + ascii_lowercase + "+/"),
    Encoding("base64url", digits + ascii_uppercase + ascii_lowercase + "-_"),
)

# Non-letters, uppercase and lowercase: pooled so that even short tokens have usable cell counts.
_CHARACTER_CLASSES = ("[^A-Za-z]", "[A-Z]", "[a-z]")


def with_randomness_p_value(tokens: DataFrame) -> DataFrame:
    """Add `encoding` and `p_value` columns for each `token`; drop rows that match no encoding.

    The null hypothesis is that the token is uniformly random. `p_value` is approximate and
    Bonferroni-corrected: the smallest p-value of all tests, multiplied by the number of tests.
    """
    token = F.col("token")

    def match_encoding(encoding: Encoding) -> Column:
        pattern = (
            "^"
            + "(?=.*[0-9])" * encoding.needs_digit
            + f"[{re.escape(encoding.alphabet)}]+$"
        )
        fields = F.lit(encoding.name).alias("encoding"), F.lit(encoding.alphabet).alias(
            "alphabet"
        )
        return F.when(token.rlike(pattern), F.array(F.struct(*fields)))

    with_encoding = tokens.select(
        "*", F.inline(F.coalesce(*map(match_encoding, ENCODINGS)))
    )
    alphabet = F.col("alphabet")

    def compute_p_value(values: Column) -> Column:
        p_values = [
            _symbol_uniformity_test(token, alphabet),
            _class_uniformity_test(token, alphabet),
            _runs_test(values, F.length(alphabet)),
            _serial_correlation_test(values, F.length(alphabet)),
        ]
        return F.least(F.least(*p_values) * len(p_values), F.lit(1.0))

    values = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - 1
    )
    return with_encoding.withColumn("p_value", let(values, compute_p_value)).drop(
        "alphabet"
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test on symbol counts."""
    expected = F.length(token) / F.length(alphabet)

    def chi_squared_term(symbol: Column) -> Column:
        observed = F.length(token) - F.length(F.replace(token, symbol))
        return (observed - expected) ** 2 / expected

    statistic = _array_sum(F.transform(F.split(alphabet, ""), chi_squared_term))
    return chi_squared_tail(statistic, F.length(alphabet) - 1)


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value of character class counts, to detect words and identifiers."""

    def chi_squared_term(char_class: str) -> Column:
        proportion = F.regexp_count(alphabet, F.lit(char_class)) / F.length(alphabet)
        expected = F.length(token) * proportion
        return F.try_divide(
            (F.regexp_count(token, F.lit(char_class)) - expected) ** 2, expected
        )

    def compute_p_value(terms: Column) -> Column:
        return F.when(
            F.size(terms) > 1, chi_squared_tail(_array_sum(terms), F.size(terms) - 1)
        )

    return let(
        F.array_compact(F.array(*map(chi_squared_term, _CHARACTER_CLASSES))),
        compute_p_value,
    )


def _adjacent_pairs(values: Column) -> tuple[Column, Column, Column]:
    n_pairs = F.size(values) - 1
    return F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), n_pairs


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a runs test on transitions between the two halves of the alphabet."""
    left, right, n_pairs = _adjacent_pairs(
        F.transform(values, lambda x: 2 * x < alphabet_size)
    )
    changes = F.zip_with(left, right, lambda a, b: (a != b).cast("int"))
    return 2 * normal_tail(
        (F.abs(_array_sum(changes) - n_pairs / 2) - 0.5) / F.sqrt(n_pairs / 4)
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    """Return the p-value for lag-1 autocorrelation, to detect sequences like `1234` or `abcd`."""
    left, right, n_pairs = _adjacent_pairs(values)
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = F.zip_with(left, right, lambda a, b: (a - mean) * (b - mean))
    return 2 * normal_tail(F.abs(_array_sum(products)) / variance / F.sqrt(n_pairs))


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal survival function with the Börjesson-Sundberg formula."""

    def survival_function(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_probability = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(z_score, survival_function)
