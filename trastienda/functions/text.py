"""String cleaning and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim() removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Options for standard-compliant JSON parsing; by default Spark accepts single quotes and NaN.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs, newlines and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise(text: Column | str) -> Column:
    """Strip and lowercase text so that emails and languages can be compared.

    Blank input returns an empty string, not null.
    """
    return F.lower(strip_whitespace(text))


def normalize_phone(phone: Column | str) -> Column:
    """Extract a phone number's digits, returning null for placeholders with no nonzero digit."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.regexp_like(phone, F.lit("[1-9]")), digits)
