"""Arithmetic for scores that are later rounded, ranked or compared with a threshold.

Floating-point sums depend on summation order and can fall on either side of a rounding boundary.
Scores are therefore kept as integers for as long as possible.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nvl2, try_divide, zeroifnull

SCORE_DECIMALS = 4
SCORE_SCALE = 10**SCORE_DECIMALS

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
_FIXED_POINT_SCALE = 2**56


@dataclass(frozen=True)
class Ratio:
    """An exact ratio of two integer SQL expressions. A null numerator represents a missing value."""

    numerator: str
    denominator: str

    def complement(self) -> "Ratio":
        return Ratio(f"({self.denominator}) - ({self.numerator})", self.denominator)

    def value(self) -> Column:
        """Return the nearest double. Using a single division ensures that equal ratios produce equal doubles."""
        return expr(f"try_divide({self.numerator}, {self.denominator})")

    def rounded_units(self) -> Column:
        """Scale the ratio by ``SCORE_SCALE`` and round to the nearest integer, with ties away from zero."""
        numerator = f"CAST({self.numerator} AS {_INTEGER_DECIMAL_TYPE})"
        denominator = f"nullif(CAST({self.denominator} AS {_INTEGER_DECIMAL_TYPE}), 0)"
        half_units = expr(f"({numerator} * {2 * SCORE_SCALE}) div {denominator}")
        return F.round(half_units / 2).cast("bigint")

    def rounded(self) -> Column:
        return self.rounded_units() / SCORE_SCALE


def weighted_ratio(terms: Sequence[tuple[Ratio, int]]) -> Ratio:
    """Return the exact weighted mean of the non-missing ratios. It evaluates to null if all are missing."""
    numerator, denominator = "0", "1"
    for ratio, weight in terms:
        term_numerator = (
            f"CAST(coalesce({ratio.numerator}, 0) AS {_INTEGER_DECIMAL_TYPE})"
        )
        term_denominator = (
            f"CAST(greatest({ratio.denominator}, 1) AS {_INTEGER_DECIMAL_TYPE})"
        )
        numerator = f"({numerator}) * {term_denominator} + {weight} * {term_numerator} * {denominator}"
        denominator = f"{denominator} * {term_denominator}"
    observed_weight = " + ".join(
        f"nvl2({ratio.numerator}, {weight}, 0)" for ratio, weight in terms
    )
    return Ratio(numerator, f"{denominator} * ({observed_weight})")


def weighted_mean(terms: Sequence[tuple[Column, float]]) -> Column:
    """Return the floating-point weighted mean of the non-null values, or null if there are none."""
    weighted_sum = reduce(add, (zeroifnull(value * weight) for value, weight in terms))
    observed_weight = reduce(
        add, (nvl2(value, lit(weight), lit(0.0)) for value, weight in terms)
    )
    return try_divide(weighted_sum, observed_weight)


def to_scaled_score(score: str) -> Column:
    """Convert a score with at most four decimal places to a scaled integer so that sums are exact."""
    return expr(f"CAST(rint({score} * {SCORE_SCALE}) AS bigint)")


def mean_score(score: str) -> Column:
    """Average scores with at most four decimal places. The aggregate is independent of partitioning."""
    return try_divide(F.sum(to_scaled_score(score)), count(score) * SCORE_SCALE)


def mean_fraction(fraction: str) -> Column:
    """Average values in [0, 1] using a fixed-point sum, so the aggregate is independent of partitioning."""
    scaled_sum = f"sum(CAST(floor({fraction} * {_FIXED_POINT_SCALE}) AS {_INTEGER_DECIMAL_TYPE}))"
    return expr(
        f"try_divide(CAST({scaled_sum} AS double), count({fraction})) / {_FIXED_POINT_SCALE}"
    )
