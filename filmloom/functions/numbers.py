"""Numeric expressions that are safe against division by zero and independent of summation order."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    covar_pop,
    floor,
    percentile_approx,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from filmloom.functions.text import ColumnOrName, column

WIDE_INTEGER_TYPE = "decimal(38, 0)"


def to_tenths(rating: ColumnOrName) -> Column:
    """Convert a rating with one decimal place to integer tenths so that sums are exact."""
    return rint(column(rating) * 10).cast("int")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(column(part) * 100.0, total)


def percent_where(condition: Column) -> Column:
    """Aggregate: return the percentage of rows where the condition is true, ignoring rows where it is null."""
    return percent(count_if(condition), F.count(condition))


def decade(year: ColumnOrName) -> Column:
    """Round a year down to the start of its decade."""
    return (floor(column(year) / 10) * 10).cast("int")


def safe_corr(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant (``corr`` would raise)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def approx_median(value: ColumnOrName) -> Column:
    """Aggregate: return an observed value within 0.002% rank error of the lower median, using bounded memory."""
    return percentile_approx(value, 0.5, 50_000)


@dataclass(frozen=True)
class MeanRating:
    """A mean rating stored as an exact fraction: the sum of ratings in tenths over their count.

    Division is deferred until ``value`` to avoid accumulating rounding error, so equal means differ by
    exactly 0 and a difference of exactly 0.5 falls on the correct side of a bin edge.
    """

    total: Column
    count: Column

    @classmethod
    def of(cls, total: ColumnOrName, count: ColumnOrName) -> "MeanRating":
        return cls(
            column(total).cast(WIDE_INTEGER_TYPE), column(count).cast(WIDE_INTEGER_TYPE)
        )

    def minus(self, other: "MeanRating") -> "MeanRating":
        """Subtract ``other`` from this mean."""
        return MeanRating(
            self.total * other.count - other.total * self.count,
            self.count * other.count,
        )

    def midpoint(self, other: "MeanRating") -> "MeanRating":
        """Return the unweighted average of the two means."""
        return MeanRating(
            self.total * other.count + other.total * self.count,
            self.count * other.count * 2,
        )

    def pooled_with(self, other: "MeanRating") -> "MeanRating":
        """Return the pooled mean of both sets of ratings."""
        return MeanRating(self.total + other.total, self.count + other.count)

    def value(self) -> Column:
        """Return the mean on the original rating scale, or null if there are no ratings."""
        return safe_divide(self.total, self.count * 10)
