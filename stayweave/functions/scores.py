"""Value-for-money scoring, and validity checks that filter out sentinel values."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayweave import rules


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(column) < float("inf")


def is_valid_price(column: str = "final_amount_min") -> Column:
    """Check that a price is finite and positive; providers send 0, -1 and NaN for sold-out or unknown."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def clean_star_rating(column: str = "star_number") -> Column:
    """Return the star rating if it is between 1 and 5, otherwise null."""
    return F.when(F.col(column).between(1, 5), F.col(column))


def clean_guest_score(column: str = "overall_score") -> Column:
    """Return the guest score if it is above 0 and at most 10, otherwise null."""
    return F.when((F.col(column) > 0) & (F.col(column) <= 10), F.col(column))


def clean_hotel_attributes() -> dict[str, Column]:
    """Return star rating, guest score and check-in/check-out columns with unknown values set to null."""
    time_cols = {
        name: F.nullif(name, F.lit("")) for name in ("checkin_time", "checkout_time")
    }
    return {
        "star_number": clean_star_rating(),
        "overall_score": clean_guest_score(),
        **time_cols,
    }


def unknown_as_zero(column: str) -> Column:
    """Replace the unknown sentinel in an amenity flag or quality score with 0 for the service score."""
    return F.when(F.col(column) == rules.UNKNOWN, 0.0).otherwise(F.col(column))


def logistic(value: Column, scale: float) -> Column:
    """Apply a scaled logistic function, mapping values to the range 0 to 1 and zero to 0.5."""
    return 1 / (1 + F.exp(-value / scale))


def service_score(
    input_cols: Sequence[str] = rules.SERVICE_INPUTS, scale: float = rules.SERVICE_SCALE
) -> Column:
    """Score a hotel's services. Null if any input is null, as missing data does not mean a missing service."""
    return logistic(reduce(add, map(unknown_as_zero, input_cols)), scale)


def price_score(
    amount_col: str = "final_amount_min", scale: float = rules.PRICE_SCALE
) -> Column:
    """Score how expensive a price is, starting at 0.5 for zero and approaching 1."""
    return logistic(F.col(amount_col), scale)


def compute_value_rank(
    service_col: str = "scoreservice", price_col: str = "price_score"
) -> Column:
    """Compute value for money as service score divided by price score, or 0 if the ratio is undefined."""
    return F.coalesce(F.try_divide(service_col, price_col), F.lit(0.0))
