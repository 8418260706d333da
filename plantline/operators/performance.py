"""Per-day and per-SKU performance over the production table.

Every function takes the production table (one row per ``production_date``
and ``sku`` with ``qty_produced`` and ``qty_defective``) and returns a lazy
DataFrame. Default days and periods come from the table itself through
scalar subqueries, so Spark runs the small bound aggregate first and
filters the main plan with its value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.labels import period_label
from plantline.functions.rates import defect_pct, good_units, yield_pct
from plantline.operators.ordering import with_rank, with_ranks

DAY_SUMS_SCHEMA = "production_date date, qty_produced bigint, qty_defective bigint"
DEFAULT_PERIOD_DAYS = 7  # days back from the latest date; both ends count, so 8 dates


def _day(value: date | str | Column | None, default: Column) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("date")


def latest_date(production: DataFrame) -> Column:
    """The latest ``production_date`` held, over all SKUs, as a scalar subquery."""
    return production.agg(F.max("production_date")).scalar()


def earliest_date(production: DataFrame) -> Column:
    """The earliest ``production_date`` held, as a scalar subquery."""
    return production.agg(F.min("production_date")).scalar()


def default_period_start(production: DataFrame) -> Column:
    """Seven days before the latest date, but not before the earliest."""
    bounds = production.agg(
        F.greatest(
            F.date_sub(F.max("production_date"), DEFAULT_PERIOD_DAYS), F.min("production_date")
        )
    )
    return bounds.scalar()


def select_skus(production: DataFrame, skus: Sequence[str] | None) -> DataFrame:
    """Rows of the given SKUs, compared exactly; ``None`` keeps all, ``[]`` none."""
    if skus is None:
        return production
    return production.filter(F.col("sku").isin(list(skus)))


def row_metrics(production: DataFrame) -> DataFrame:
    """Each row with good units and its defect percentage (NULL when nothing was made)."""
    return production.select(
        "production_date",
        "sku",
        "qty_produced",
        "qty_defective",
        good_units("qty_produced", "qty_defective").alias("qty_good"),
        defect_pct("qty_defective", "qty_produced").alias("defect_pct"),
    )


def date_bounds(production: DataFrame) -> DataFrame:
    """One row: earliest and latest production date, and the rows held."""
    return production.agg(
        F.min("production_date").alias("min_date"),
        F.max("production_date").alias("max_date"),
        F.count(F.lit(1)).alias("rows_held"),
    )


def default_period(production: DataFrame) -> DataFrame:
    """One row: the dashboard's default review period, both ends included."""
    return production.agg(
        F.greatest(
            F.date_sub(F.max("production_date"), DEFAULT_PERIOD_DAYS), F.min("production_date")
        ).alias("period_start"),
        F.max("production_date").alias("period_end"),
    )


def sku_list(production: DataFrame) -> DataFrame:
    """Distinct SKUs in code-point order with their 1-based position and row count."""
    skus = production.groupBy("sku").agg(F.count(F.lit(1)).alias("rows_held"))
    return with_rank(skus, [F.asc("sku")], "position").select("sku", "position", "rows_held")


def day_sums(production: DataFrame) -> DataFrame:
    """Produced and defective units of every day; sums of parts of the table add up."""
    return production.groupBy("production_date").agg(
        F.sum("qty_produced").alias("qty_produced"), F.sum("qty_defective").alias("qty_defective")
    )


def yield_of_sums(sums: DataFrame) -> DataFrame:
    """``daily_yield`` from any number of ``day_sums``."""
    good = good_units("qty_produced", "qty_defective")
    return (
        day_sums(sums)
        .withColumn("qty_good", good)
        .withColumn("yield_pct", yield_pct("qty_good", "qty_produced"))
    )


def daily_yield(production: DataFrame) -> DataFrame:
    """Plant-wide produced, defective and good units and yield for every day."""
    return yield_of_sums(production)


def monthly_category_statistics(production: DataFrame) -> DataFrame:
    """Units, yield and the spread of daily defect rates of every month and category.

    Categories count as one if they are equal without outer spaces and in lower
    case. Every row's rate weighs the same; rows with nothing produced have none.
    """
    rates = production.select(
        F.trunc("production_date", "month").alias("month_start"),
        F.lower(F.trim("category")).alias("category"),
        "qty_produced",
        good_units("qty_produced", "qty_defective").alias("qty_good"),
        defect_pct("qty_defective", "qty_produced").alias("rate"),
    )
    return (
        rates.groupBy("month_start", "category")
        .agg(
            F.count(F.lit(1)).alias("sku_days"),
            F.sum("qty_produced").alias("qty_produced"),
            F.sum("qty_good").alias("qty_good"),
            F.avg("rate").alias("mean_rate"),
            F.median("rate").alias("median_rate"),
            F.stddev_samp("rate").alias("sd_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .select(
            "month_start",
            "category",
            "sku_days",
            "qty_produced",
            "qty_good",
            yield_pct("qty_good", "qty_produced").alias("yield_pct"),
            *[f"{name}_rate" for name in ("mean", "median", "sd", "min", "max")],
        )
    )


def sku_totals(rows: DataFrame) -> DataFrame:
    """Per SKU: summed produced and defective units and their ratio as a percentage."""
    return (
        rows.groupBy("sku")
        .agg(
            F.sum("qty_produced").alias("qty_produced"),
            F.sum("qty_defective").alias("qty_defective"),
        )
        .withColumn("defect_rate", defect_pct("qty_defective", "qty_produced"))
    )


def with_view_ranks(
    totals: DataFrame, defective_rank: bool = False, view: Sequence[str] = ()
) -> DataFrame:
    """The dashboard orderings as 1-based ranks, NULL rates last, ties by SKU.

    ``view`` names the column that tells several tables in ``totals`` apart, if any.
    """
    orders = {
        "reject_rank": -F.col("defect_rate"),
        "volume_rank": F.col("qty_produced"),
        "rate_rank": F.col("defect_rate"),
    }
    if defective_rank:
        orders["defective_rank"] = F.col("qty_defective")
    cols = [*view, "sku", "qty_produced", "qty_defective", "defect_rate", *orders]
    return with_ranks(totals, [*view, "sku"], orders, view).select(*cols)


def day_rows(production: DataFrame, day: date | str | Column | None = None) -> DataFrame:
    """Rows of one day, by default the latest."""
    return production.filter(F.col("production_date") == _day(day, latest_date(production)))


def period_rows(
    production: DataFrame,
    start: date | str | Column | None = None,
    end: date | str | Column | None = None,
) -> DataFrame:
    """Rows from ``start`` to ``end`` inclusive, by default the default period.

    A lone ``start`` or ``end`` means that one day.
    """
    start, end = (end if start is None else start), (start if end is None else end)
    lo = _day(start, default_period_start(production))
    hi = _day(end, latest_date(production))
    return production.filter(F.col("production_date").between(lo, hi))


def history_rows(production: DataFrame, day: date | str | Column | None = None) -> DataFrame:
    """Rows dated on or before ``day``, by default the latest date."""
    return production.filter(F.col("production_date") <= _day(day, latest_date(production)))


def sku_day_performance(
    production: DataFrame, day=None, skus: Sequence[str] | None = None
) -> DataFrame:
    """Each selected SKU's volume and defect rate on one day, with the three ranks."""
    rows = day_rows(select_skus(production, skus), _day(day, latest_date(production)))
    return with_view_ranks(sku_totals(rows))


def sku_period_performance(
    production: DataFrame, start=None, end=None, skus: Sequence[str] | None = None
) -> DataFrame:
    """Each selected SKU's volume and defect rate over a date range (a ratio of sums)."""
    if start is None and end is None:
        start, end = default_period_start(production), latest_date(production)
    rows = period_rows(select_skus(production, skus), start, end)
    return with_view_ranks(sku_totals(rows))


def sku_period_report(
    production: DataFrame,
    skus: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Volume and defect rate over a stated period for a list of SKUs, with the period's label.

    ``skus`` has a column ``sku``; repeated and unknown SKUs change nothing. The
    list is a table, so it may be as long as the plant's catalogue. A lone
    ``start`` or ``end`` means that one day, neither the default period.
    """
    start, end = (end if start is None else start), (start if end is None else end)
    first = _day(start, default_period_start(production))
    last = _day(end, latest_date(production))
    rows = production.filter(F.col("production_date").between(first, last))
    return sku_totals(rows.join(skus.select("sku"), "sku", "left_semi")).select(
        "sku",
        period_label(first, last).alias("period_label"),
        "qty_produced",
        "qty_defective",
        "defect_rate",
    )


def sku_cumulative_performance(
    production: DataFrame, day=None, skus: Sequence[str] | None = None
) -> DataFrame:
    """Each selected SKU's volume and defect rate over all history up to a day."""
    rows = history_rows(select_skus(production, skus), _day(day, latest_date(production)))
    return with_view_ranks(sku_totals(rows), defective_rank=True)


def dashboard_sku_views(
    production: DataFrame,
    day=None,
    start=None,
    end=None,
    skus: Sequence[str] | None = None,
) -> DataFrame:
    """The day, period and cumulative SKU tables in one result, tagged by ``view``."""
    rows, day = select_skus(production, skus), _day(day, latest_date(production))
    if start is None and end is None:
        start, end = default_period_start(production), latest_date(production)
    views = {
        "day": day_rows(rows, day),
        "period": period_rows(rows, start, end),
        "cumulative": history_rows(rows, day),
    }
    totals = [sku_totals(part).withColumn("view", F.lit(name)) for name, part in views.items()]
    return with_view_ranks(reduce(DataFrame.unionByName, totals), view=["view"])


def running_totals(production: DataFrame) -> DataFrame:
    """Each SKU's cumulative units and defect rate at every date it has a row."""
    w = Window.partitionBy("sku").orderBy("production_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        production.select(
            "sku",
            "production_date",
            F.sum("qty_produced").over(w).alias("cum_produced"),
            F.sum("qty_defective").over(w).alias("cum_defective"),
        )
        .withColumn("cum_defect_rate", defect_pct("cum_defective", "cum_produced"))
    )


def sku_history(production: DataFrame, skus: Sequence[str] | None = None) -> DataFrame:
    """Each SKU's daily defect-rate series with its 1-based place in date order."""
    w = Window.partitionBy("sku").orderBy("production_date")
    return select_skus(production, skus).select(
        "sku",
        "production_date",
        defect_pct("qty_defective", "qty_produced").alias("defect_pct"),
        F.row_number().over(w).alias("seq"),
    )
