"""Statistical expressions guarded against ANSI-mode errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both sides are non-NULL.

    NULL (instead of an error or NaN) when fewer than two pairs exist or either side is
    constant. ``regr_*`` aggregates already skip incomplete pairs.
    """
    sxx = F.regr_sxx(b, a)  # regr_sxx(y, x) is the sum of squares of x
    syy = F.regr_syy(b, a)
    sxy = F.regr_sxy(b, a)
    return F.when((F.regr_count(b, a) >= 2) & (sxx > 0) & (syy > 0),
                  sxy / F.sqrt(sxx * syy))
