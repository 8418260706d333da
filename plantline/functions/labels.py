"""Display labels for reports and the dashboard.

Decimal labels are rendered with Spark's ``format_number`` using a
``DecimalFormat`` pattern. It rounds the exact binary value half-to-even,
so 2.45 gives ``2.5`` and 6.25 gives ``6.2``, as report readers expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKU_PREFIX = "SKU_"
ALERT_SUBJECT_PREFIX = "URGENT: SPC Control Limit Breached - "


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _fixed(x: Column, pattern: str) -> Column:
    return F.call_function("format_number", x.cast("double"), F.lit(pattern))


def percent_label(x: Column | str, decimals: int = 1) -> Column:
    """``12.3%``: one decimal by default, no thousands separators, NULL stays NULL."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.concat(_fixed(_c(x), pattern), F.lit("%"))


def count_label(x: Column | str) -> Column:
    """Whole number with thousands commas: ``1,234,567``."""
    return F.format_number(_c(x).cast("bigint"), 0)


def compact_count_label(x: Column | str) -> Column:
    """``1.3k`` from 1000 up (thousands to one decimal), otherwise the digits."""
    v = _c(x)
    return F.when(
        v >= 1000, F.concat(_fixed(v.cast("double") / F.lit(1000.0), "0.0"), F.lit("k"))
    ).otherwise(v.cast("string"))


def sku_label(sku: Column | str) -> Column:
    """The SKU with every ``SKU_`` removed, not only a leading one."""
    return F.replace(_c(sku), F.lit(SKU_PREFIX), F.lit(""))


def iso_date_label(d: Column | str) -> Column:
    """``2024-03-09``."""
    return F.date_format(_c(d), "yyyy-MM-dd")


def long_date_label(d: Column | str) -> Column:
    """``March 09, 2024``."""
    return F.date_format(_c(d), "MMMM dd, yyyy")


def period_label(start: Column | str, end: Column | str) -> Column:
    """``Mar 02 to Mar 09, 2024``: only the end's year is shown."""
    first, last = F.date_format(_c(start), "MMM dd"), F.date_format(_c(end), "MMM dd, yyyy")
    return F.concat(first, F.lit(" to "), last)


def alert_subject(sku: Column | str) -> Column:
    """E-mail subject line of an SPC alert for ``sku``."""
    return F.concat(F.lit(ALERT_SUBJECT_PREFIX), _c(sku))
