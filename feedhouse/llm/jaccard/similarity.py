"""Set size and overlap bounds for a Jaccard threshold, in exact integer arithmetic."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_div(dividend: int | Column, divisor: int) -> int | Column:
    """Divide a non-negative integer and round up."""
    padded = dividend + (divisor - 1)
    return (
        F.call_function("div", padded, F.lit(divisor))
        if isinstance(padded, Column)
        else padded // divisor
    )


@dataclass(frozen=True)
class Similarity:
    """The threshold `intersection / union >= above / below`. Its predicates accept numbers, arrays or Columns."""

    above: int
    below: int

    @classmethod
    def of(cls, threshold: float) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}."
            )
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def reached(self, overlap, size, other_size):
        """Check whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * self.below >= (size + other_size - overlap) * self.above

    def reachable(self, overlap, size):
        """Check whether the overlap meets the threshold in the best case, where the other set is a subset."""
        return self.reached(overlap, size, overlap)

    def smallest_partner(self, size: int | Column) -> int | Column:
        """Return the minimum size, and therefore the minimum overlap, of a set similar to one of `size`."""
        return ceil_div(size * self.above, self.below)

    def least_overlap(self, size: int, other_size: int) -> int:
        """Return the minimum overlap for two sets of the given sizes to meet the threshold."""
        return ceil_div((size + other_size) * self.above, self.above + self.below)
