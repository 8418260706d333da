"""Report datasets: the latest-day e-mail report and the dashboard's day widgets.

"Latest" for the report is the plant's latest production date over all
SKUs. It is a one-row aggregate used as a scalar subquery, so the day's
rows are selected without joining the fact rows to anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.labels import (
    compact_count_label,
    count_label,
    iso_date_label,
    long_date_label,
    percent_label,
    period_label,
    sku_label,
)
from plantline.functions.rates import defect_pct, good_units, yield_pct
from plantline.operators.ordering import with_prior_max, with_rank
from plantline.operators.performance import _day, day_rows, latest_date, select_skus
from plantline.operators.spc import spc_history
from plantline.sources.drop_tables import PRODUCTION, routed_files

LINE_COLUMNS = ["production_date", "sku", "category", "qty_produced", "qty_defective"]


def latest_day_rows(production: DataFrame) -> DataFrame:
    """All stored rows of the plant's latest production day."""
    return day_rows(production).select(*LINE_COLUMNS)


def _day_summary(rows: DataFrame, signed: bool = False) -> DataFrame:
    return (
        rows.groupBy("production_date")
        .agg(
            F.sum("qty_produced").alias("qty_produced"),
            F.sum("qty_defective").alias("qty_defective"),
        )
        .withColumn("qty_good", good_units("qty_produced", "qty_defective"))
        .withColumn("yield_pct", yield_pct("qty_good", "qty_produced", signed))
    )


def _summary_labels(summary: DataFrame) -> DataFrame:
    return summary.select(
        F.col("production_date").alias("report_date"),
        iso_date_label("production_date").alias("date_label"),
        "qty_produced",
        "qty_defective",
        "qty_good",
        count_label("qty_good").alias("good_label"),
        "yield_pct",
        percent_label("yield_pct").alias("yield_label"),
    )


def report_summary(production: DataFrame, signed: bool = False) -> DataFrame:
    """The report's executive summary for the latest day; no row when nothing is stored.

    ``signed`` gives days with a negative total their yield instead of 0.
    """
    return _summary_labels(_day_summary(day_rows(production), signed))


def report_summary_history(production: DataFrame) -> DataFrame:
    """The executive summary of every production day, as if each were the latest."""
    return _summary_labels(_day_summary(production))


def report_sku_table(production: DataFrame) -> DataFrame:
    """Latest-day rows, not grouped, worst defect rate first, with labels."""
    rows = day_rows(production).select(
        "sku",
        sku_label("sku").alias("sku_label"),
        "qty_produced",
        count_label("qty_produced").alias("produced_label"),
        defect_pct("qty_defective", "qty_produced").alias("defect_rate"),
    ).withColumn("rate_label", percent_label("defect_rate"))
    return with_rank(rows, [F.desc_nulls_last("defect_rate"), F.asc("sku")], "rank")


def daily_report(production: DataFrame) -> DataFrame:
    """The whole daily report as rows: the summary labels repeated on each SKU row."""
    summary = report_summary(production, signed=True).select(
        F.col("report_date").alias("production_date"), "date_label", "good_label", "yield_label"
    )
    rows = day_rows(production).select(
        "production_date",
        "sku",
        sku_label("sku").alias("sku_label"),
        count_label("qty_produced").alias("produced_label"),
        defect_pct("qty_defective", "qty_produced").alias("defect_rate"),
    ).withColumn("rate_label", percent_label("defect_rate"))
    ranked = with_rank(rows, [F.desc_nulls_last("defect_rate"), F.asc("sku")], "rank")
    # The summary has one row, so broadcasting it is bounded.
    return ranked.join(F.broadcast(summary), "production_date").select(
        F.col("date_label").alias("report_date"),
        "good_label",
        "yield_label",
        "sku_label",
        "produced_label",
        "defect_rate",
        "rate_label",
        "rank",
    )


def daily_scorecard(
    production: DataFrame, day=None, skus: Sequence[str] | None = None
) -> DataFrame:
    """Date label, compact good units and yield for a day and SKU selection."""
    d = _day(day, latest_date(production))
    rows = select_skus(production, skus).filter(F.col("production_date") == d)
    summary = _day_summary(rows)
    return summary.select(
        F.col("production_date").alias("day"),
        long_date_label("production_date").alias("date_label"),
        "qty_produced",
        "qty_good",
        "yield_pct",
        compact_count_label("qty_good").alias("good_label"),
        percent_label("yield_pct").alias("yield_label"),
    )


def reject_table(production: DataFrame, day=None, skus: Sequence[str] | None = None) -> DataFrame:
    """Each selected SKU's defect rate on a day, worst first, with its label."""
    d = _day(day, latest_date(production))
    rows = select_skus(production, skus).filter(F.col("production_date") == d)
    totals = rows.groupBy("sku").agg(
        defect_pct(F.sum("qty_defective"), F.sum("qty_produced")).alias("defect_rate")
    )
    labelled = totals.select(
        F.col("sku").alias("sku_name"),
        "defect_rate",
        percent_label("defect_rate").alias("defect_rate_label"),
    )
    return with_rank(labelled, [F.desc_nulls_last("defect_rate"), F.asc("sku_name")], "rank")


def daily_reject_ranking(production: DataFrame) -> DataFrame:
    """Every day's SKUs ranked by reject rate, worst first; one window per day."""
    by_day = Window.partitionBy("production_date")
    ordered = by_day.orderBy(F.desc_nulls_last("defect_rate"), F.asc("sku"))
    rates = production.select(
        "production_date",
        "sku",
        "qty_produced",
        defect_pct("qty_defective", "qty_produced").alias("defect_rate"),
    )
    return rates.select(
        "*",
        F.row_number().over(ordered).alias("rank"),
        F.count(F.lit(1)).over(by_day).alias("day_skus"),
    )


def weekly_management_report(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Output, yield, deliveries, limit breaches and the worst SKU of every week.

    Weeks run from Monday to Sunday; those without production have no row.
    The worst SKU has the highest defect rate over the whole week; ties go to
    the lowest SKU.
    """

    def week(day: str):
        return F.trunc(day, "week").alias("week_start")

    per_sku = production.groupBy(week("production_date"), "sku").agg(
        F.sum("qty_produced").alias("qty_produced"), F.sum("qty_defective").alias("qty_defective")
    )
    rate = defect_pct("qty_defective", "qty_produced")
    weeks = per_sku.groupBy("week_start").agg(
        F.sum("qty_produced").alias("qty_produced"),
        F.sum(good_units("qty_produced", "qty_defective")).alias("qty_good"),
        F.min(F.when(rate.isNotNull(), F.struct((-rate).alias("minus"), "sku"))).alias("_worst"),
    )
    delivered = deliveries.groupBy(week("delivery_date")).agg(
        F.sum("qty_delivered").alias("_delivered")
    )
    breaches = (
        spc_history(production)
        .filter("is_breached")
        .groupBy(week("production_date"))
        .agg(F.count(F.lit(1)).alias("_breaches"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        weeks.join(delivered, "week_start", "left")
        .join(breaches, "week_start", "left")
        .select(
            "week_start",
            period_label("week_start", F.date_add("week_start", 6)).alias("period_label"),
            "qty_produced",
            "qty_good",
            yield_pct("qty_good", "qty_produced").alias("yield_pct"),
            F.coalesce("_delivered", zero).alias("qty_delivered"),
            F.coalesce("_breaches", zero).alias("breaches"),
            F.col("_worst.sku").alias("worst_sku"),
            (F.lit(0.0) - F.col("_worst.minus")).alias("worst_rate"),
        )
    )


def reports_as_sent(production_winners: DataFrame, files: DataFrame) -> DataFrame:
    """Each day's figures as first reported against its final ones.

    A report goes out after every production file's load and covers the latest
    day loaded by then. That day only moves forward, so when a day is first
    reported, all of its rows come from the file just loaded.
    """
    latest = production_winners.groupBy("file_id").agg(F.max("production_date").alias("_own"))
    loads = routed_files(files).filter(F.col("target") == PRODUCTION).join(latest, "file_id", "left")
    order = [F.asc("dropped_at"), F.asc("file_id")]
    sent = with_prior_max(loads.select("file_id", "dropped_at", "_own"), order, "_own", "latest_before")
    reports = (
        sent.groupBy(F.greatest("_own", "latest_before").alias("production_date"))
        .agg(
            F.count(F.lit(1)).alias("reports_sent"),
            F.min(F.struct("dropped_at", "file_id")).alias("_first"),
        )
        .filter(F.col("production_date").isNotNull())
    )
    good = good_units("qty_produced", "qty_defective")
    in_first = F.col("file_id") == F.col("_first.file_id")
    figures = (
        production_winners.join(reports, "production_date")
        .groupBy("production_date", "reports_sent", F.col("_first.dropped_at").alias("first_sent_at"))
        .agg(
            F.sum(F.when(in_first, good)).alias("first_qty_good"),
            F.sum(F.when(in_first, F.col("qty_produced"))).alias("_first_produced"),
            F.sum(good).alias("final_qty_good"),
            F.sum("qty_produced").alias("_final_produced"),
        )
    )
    return figures.select(
        F.col("production_date").alias("report_date"),
        "reports_sent",
        "first_sent_at",
        "first_qty_good",
        yield_pct("first_qty_good", "_first_produced").alias("first_yield_pct"),
        "final_qty_good",
        yield_pct("final_qty_good", "_final_produced").alias("final_yield_pct"),
    )
