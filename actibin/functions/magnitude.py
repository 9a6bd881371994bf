"""Signal vector magnitude (SVM) of a three-axis sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def svm(ax: Column | str, ay: Column | str, az: Column | str) -> Column:
    """``max(0, sqrt(ax² + ay² + az²) - 1)`` in g, the magnitude minus gravity.

    Clipped, not absolute: a norm of 0.5 gives 0.  A null or NaN axis gives
    null, never 0, so dropouts do not count as rest; an infinite axis with
    the others present gives +inf.
    """
    axes = [F.col(c) if isinstance(c, str) else c for c in (ax, ay, az)]
    present = None
    for a in axes:
        ok = a.isNotNull() & ~F.isnan(a)
        present = ok if present is None else present & ok
    norm = F.sqrt(axes[0] * axes[0] + axes[1] * axes[1] + axes[2] * axes[2])
    return F.when(present, F.greatest(F.lit(0.0), norm - F.lit(1.0)))


def is_finite(c: Column | str) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
