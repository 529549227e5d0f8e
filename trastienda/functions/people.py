"""Column expressions for personal attributes: payer email, country and audience age range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.text import STRICT_JSON_OPTIONS, normalise, strip_whitespace

# Maps country codes to the full names used in the warehouse.
COUNTRY_NAMES = {"MX": "Mexico", "BR": "Brasil", "AR": "Argentina", "CO": "Colombia"}


def payer_email() -> Column:
    """Return the normalised `paypal_email`, falling back to `email` only when it is null."""
    return normalise(F.coalesce("paypal_email", "email"))


def country_name(country: Column) -> Column:
    """Map known country codes to names. Other values, including 'mx', pass through unchanged."""
    name_map = F.create_map(
        *(F.lit(text) for pair in COUNTRY_NAMES.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(name_map, country), country)


def address_country(address: Column | str) -> Column:
    """Extract the country from a JSON address; null unless it is a string field of an object."""
    # Spark ignores content after a complete JSON value, so append a sentinel to force a full parse.
    wrapped = F.concat(F.lit("["), address, F.lit(', {"end_mark": true}]'))
    parsed = F.from_json(
        wrapped, "array<struct<country:variant,end_mark:boolean>>", STRICT_JSON_OPTIONS
    )
    country = F.get(parsed, 0)["country"]
    is_fully_parsed = F.get(parsed, 1)["end_mark"]
    is_string = F.to_json(country).startswith('"')
    return F.when(
        is_fully_parsed & is_string,
        country_name(strip_whitespace(country.cast("string"))),
    )


def parse_age_range(age_range: Column | str) -> tuple[Column, Column]:
    """Parse a range such as '26-39' into its bounds. Both are null unless both are integers."""
    parts = F.split(age_range, "-")

    def parse_bound(index: int) -> Column:
        part = strip_whitespace(F.get(parts, index))
        return F.when(part.rlike(r"^\+?\d+\z"), part.try_cast("int"))

    low, high = parse_bound(0), parse_bound(1)
    return F.when(high.isNotNull(), low), F.when(low.isNotNull(), high)
