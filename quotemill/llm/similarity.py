"""Jaccard similarity threshold for shingle sets, using integer arithmetic so ties are exact."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import salted_join


@dataclass(frozen=True)
class JaccardThreshold:
    """A threshold of ``part / whole``. Predicates accept scalars, NumPy arrays or Spark columns."""

    part: int
    whole: int

    @classmethod
    def at_least(cls, similarity: float) -> Self:
        """Create a threshold from a minimum similarity in the range (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def links[Size](self, overlap: Size, size_a: Size, size_b: Size) -> Size:
        """Check whether two sets with ``overlap`` common elements meet the threshold."""
        return (self.whole + self.part) * overlap >= self.part * (size_a + size_b)

    def allows_sizes[Size](self, size_a: Size, size_b: Size) -> Size:
        """Check whether sets of these sizes could meet the threshold (length filter)."""
        return self.links(size_a, size_a, size_b) & self.links(size_b, size_a, size_b)

    def least_shared[Size](self, size: Size) -> Size:
        """Return the minimum overlap that a set of this size needs to meet the threshold."""
        return -(-self.part * size // self.whole)

    def largest_partner[Size](self, overlap: Size, size: Size) -> Size:
        """Return the maximum size of a set that can match one of ``size`` with this ``overlap``."""
        return (self.whole + self.part) * overlap // self.part - size


def confirmed(
    candidates_df: DataFrame, shingles_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose full sets meet the threshold. Only ``b`` may be skewed."""
    a_df, b_df = (
        shingles_df.select("doc_id", "shingles").toDF(side, f"set_{side}")
        for side in "ab"
    )
    joined_df = salted_join(candidates_df, b_df, ["b"]).join(a_df, "a")
    set_cols = F.array_intersect("set_a", "set_b"), "set_a", "set_b"
    meets_threshold = threshold.links(
        *(F.size(column).cast("long") for column in set_cols)
    )
    return joined_df.filter(meets_threshold).select("a", "b")
