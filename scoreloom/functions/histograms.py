"""Equal-width histograms, stored as arrays of bin counts, and the divergence between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    when,
    zip_with,
)

N_BINS = 10
# Enough iterations to narrow any range to two adjacent doubles, even for a bin edge near zero.
_BISECTION_STEPS = 128


def bin_number(value: Column, lo: Column | float, hi: Column | float) -> Column:
    """Return the bin index of a value in [lo, hi], or 0 if `lo` equals `hi`. The last bin includes `hi`."""
    position = try_divide(N_BINS * (value - lo), lit(hi - lo))
    return least(coalesce(floor(position), lit(0)), lit(N_BINS - 1)).cast("int")


def bin_edge(bin_idx: Column, lo: Column, hi: Column) -> Column:
    """Return the lower edge of a bin."""
    return lo + bin_idx * (hi - lo) / N_BINS


def min_value_in_bin(bin_idx: Column, lo: Column, hi: Column) -> Column:
    """Bisect for the smallest double that `bin_number` assigns to this bin or a later one; infinity if none.

    Unlike `bin_edge`, this is consistent with `bin_number` even for values within rounding error of the edge.
    """

    def bisect_step(bounds: Column, _: Column) -> Column:
        mid = bounds[0] / 2 + bounds[1] / 2
        return when(bin_number(mid, lo, hi) < bin_idx, array(mid, bounds[1])).otherwise(
            array(bounds[0], mid)
        )

    min_value = aggregate(
        sequence(lit(1), lit(_BISECTION_STEPS)), array(lo, hi), bisect_step
    )[1]
    return when(bin_number(hi, lo, hi) >= bin_idx, min_value).otherwise(float("inf"))


def histogram(bin_idx: Column, weight: Column) -> Column:
    """Aggregate weights into an array of per-bin sums, including empty bins."""
    return array(
        *(F.sum(when(bin_idx == index, weight).otherwise(0)) for index in range(N_BINS))
    )


def total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def jensen_shannon(left: Column, right: Column) -> Column:
    """Base-2 Jensen-Shannon divergence (Lin, 1991) of two histograms, in [0, 1]; null if either is empty."""
    left_total = total(left)
    right_total = total(right)

    def bin_divergence(left_count: Column, right_count: Column) -> Column:
        p = try_divide(left_count, left_total)
        q = try_divide(right_count, right_total)
        mixture = (p + q) / 2
        return _relative_entropy(p, mixture) + _relative_entropy(q, mixture)

    kl_sum = aggregate(
        zip_with(left, right, bin_divergence), lit(0.0), lambda acc, term: acc + term
    )
    return when(
        (left_total > 0) & (right_total > 0),
        least(greatest(kl_sum / 2, lit(0.0)), lit(1.0)),
    )


def _relative_entropy(prob: Column, mixture: Column) -> Column:
    return when(prob > 0, prob * log2(prob / mixture)).otherwise(0.0)
