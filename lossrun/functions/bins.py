"""Binning expressions for values, row positions and timestamps."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossrun.functions.numbers import ColumnLike, column


@dataclass(frozen=True)
class Bands:
    """Labelled half-open intervals between consecutive edges."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed_above: bool

    def label(self, value: ColumnLike) -> Column:
        """Return the label of the band containing the value, or null if there is none."""
        value = column(value)
        cases = []
        for (low, high), label in zip(pairwise(self.edges), self.labels, strict=True):
            if self.closed_above:
                cases.append(F.when((value > low) & (value <= high), label))
            else:
                cases.append(F.when((value >= low) & (value < high), label))
        return F.coalesce(*cases)


# Age bands for the exploratory reports and the fairness audit.
REPORT_AGE_BANDS = Bands(
    edges=(17, 25, 35, 45, 55, 65, 100),
    labels=("18-25", "26-35", "36-45", "46-55", "56-65", "65+"),
    closed_above=True,
)
FAIRNESS_AGE_BANDS = Bands(
    edges=(0, 25, 40, 60, 200),
    labels=("<25", "25-40", "40-60", "60+"),
    closed_above=False,
)


def integer_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide integers without the precision loss of converting to double."""
    return F.call_function("div", column(dividend), column(divisor))


def equal_count_bin(position: ColumnLike, n_rows: ColumnLike, n_bins: int) -> Column:
    """Return the 1-based quantile bin of a 0-based position among ``n_rows`` rows.

    Edges are the interpolated quantiles of the positions, and a position on an edge belongs to
    the lower bin. ``ntile`` distributes the remainder differently.
    """
    max_position = F.greatest(column(n_rows) - 1, F.lit(1))
    bin_number = integer_divide(
        column(position) * n_bins + max_position - 1, max_position
    )
    return F.greatest(bin_number, F.lit(1)).cast("int")


def probability_bin(probability: ColumnLike, n_bins: int) -> Column:
    """Return the 0-based equal-width bin of a probability. The last bin includes 1."""
    return F.least(F.floor(n_bins * column(probability)), F.lit(n_bins - 1)).cast("int")


def month_start(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return F.trunc(column(timestamp).cast("date"), "month")
