"""Binning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Left-closed tenure bucket edges in months: [0,6) [6,12) [12,24) [24,60) [60,inf).
TENURE_EDGES = (0, 6, 12, 24, 60)


def tenure_bucket(tenure: Column | str, edges=TENURE_EDGES) -> Column:
    """Bucket number 0..len(edges)-1; null for a negative or missing tenure."""
    t = F.col(tenure) if isinstance(tenure, str) else tenure
    expr = None
    for i in range(len(edges) - 1, -1, -1):
        cond = t >= F.lit(edges[i])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None)).cast("int")


def equal_width_bin(value: Column, lo: Column, hi: Column, nbins: int) -> Column:
    """Bin of ``value`` among ``nbins`` equal-width bins over [lo, hi].

    Bin b holds [lo + b*w, lo + (b+1)*w); the last bin also holds hi; lo == hi gives bin 0.
    The floor of the quotient is corrected by one step where rounding put a value on the
    wrong side of an edge, so membership follows the edge definition exactly.
    """
    w = (hi - lo) / F.lit(float(nbins))
    raw = F.floor((value - lo) / w).cast("int")
    fixed = (F.when(value < lo + raw.cast("double") * w, raw - 1)
             .when(value >= lo + (raw + 1).cast("double") * w, raw + 1)
             .otherwise(raw))
    return (F.when(hi == lo, F.lit(0))
            .otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(nbins - 1)))).cast("int")


def bin_edges(b: Column, lo: Column, hi: Column, nbins: int) -> tuple[Column, Column]:
    """Lower and upper edge of bin ``b``; a constant column has one bin [lo, hi]."""
    w = (hi - lo) / F.lit(float(nbins))
    lower = F.when(hi == lo, lo).otherwise(lo + b.cast("double") * w)
    upper = F.when(hi == lo, hi).otherwise(lo + (b + 1).cast("double") * w)
    return lower, upper
