"""Defect rates and yield, with the division done before the scaling by 100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def defect_pct(defective: Column | str, produced: Column | str) -> Column:
    """``defective / produced * 100``; NULL when ``produced`` is 0 or NULL."""
    return F.try_divide(_c(defective).cast("double"), _c(produced).cast("double")) * F.lit(100.0)


def yield_pct(good: Column | str, produced: Column | str, signed: bool = False) -> Column:
    """``good / produced * 100`` when ``produced`` is above 0, else 0.

    With ``signed``, totals below 0 (more units taken back than made) have a yield too.
    """
    p = _c(produced)
    return F.when(p != 0 if signed else p > 0, _c(good).cast("double") / p.cast("double") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )


def good_units(produced: Column | str, defective: Column | str) -> Column:
    """Produced minus defective, not clamped at zero."""
    return _c(produced) - _c(defective)
