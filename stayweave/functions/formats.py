"""Formatting expressions for prices, offers and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFER_FIELDS = ("provider", "price", "url")

_MAX_DOUBLE_DIGITS = 17


def price_text(amount: Column | str) -> Column:
    """Format an amount as an integer, rounded half to even, with comma separators regardless of locale."""
    return F.format_number(amount, 0)


def offer(provider: Column | str, price: Column | str, url: Column | str) -> Column:
    """Build an offer struct, replacing nulls with empty strings."""
    field_values = zip(OFFER_FIELDS, (provider, price, url))
    return F.struct(
        *(F.coalesce(value, F.lit("")).alias(field) for field, value in field_values)
    )


def offer_as_map(struct: Column) -> Column:
    """Convert an offer struct to the string map used for storage."""
    return F.create_map(
        *(part for field in OFFER_FIELDS for part in (F.lit(field), struct[field]))
    )


def offer_as_struct(stored: Column) -> Column:
    """Convert a stored offer map to a struct, which unlike a map can be compared and sorted."""
    return F.struct(*(stored[field].alias(field) for field in OFFER_FIELDS))


def to_string_or_zero(value: Column) -> Column:
    """Cast a value to string, returning "0" for null."""
    return F.coalesce(value.cast("string"), F.lit("0"))


def format_decimal(number: Column) -> Column:
    """Format a double as the shortest round-trip decimal string without an exponent."""
    default_str = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    expanded = F.transform(
        _format_shortest_scientific(F.abs(number)), _expand_scientific_notation
    )[0]
    return F.when(default_str.contains("E"), F.concat(sign, expanded)).otherwise(
        default_str
    )


def _format_shortest_scientific(number: Column) -> Column:
    """Return the shortest round-trip scientific notation, such as ``1.25e+07``, in a one-element array."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(_MAX_DOUBLE_DIGITS)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), number),
    )
    return F.slice(
        F.filter(candidates, lambda candidate: candidate.cast("double") == number), 1, 1
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    n_int_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), n_int_digits + 1), "0")
    at_least_one = F.concat(
        F.left(padded, n_int_digits), F.lit("."), F.substr(padded, n_int_digits + 1)
    )
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_int_digits), digits)
    return F.when(n_int_digits > 0, at_least_one).otherwise(below_one)


def get_matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )
