"""Ready-to-run jobs over a folder holding the drop-folder tables.

Each job takes ``(spark, folder)``, reads ``drop_files``, ``production_log``
and ``delivery_log`` from ``folder`` and returns a lazy DataFrame. The
production and delivery tables are derived from the exports by the same
loading rules the warehouse applies, so these jobs and a stored warehouse
agree row for row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.dates import date_lookup
from plantline.operators import (
    files,
    ingest,
    names,
    performance,
    reconcile,
    redrops,
    reports,
    spc,
    validate,
)
from plantline.plans.warehouse import LoadOptions, Warehouse
from plantline.session import materialize, new_work_dir
from plantline.sources.drop_tables import (
    DELIVERY,
    PRODUCTION,
    DropTables,
    date_texts,
    line_numbers,
    read_drop_tables,
)


def _tables(spark: SparkSession, folder: str) -> DropTables:
    return read_drop_tables(spark, folder)


def _winners(tables: DropTables) -> DataFrame:
    # Production rows with their arrival time, computed once like the table itself.
    return materialize(ingest.production_winners(tables), "winners")


def _production(spark: SparkSession, folder: str) -> DataFrame:
    # The production table is small (one row per SKU and day) and read several
    # times by ranks and scalar subqueries, so it is computed once.
    return materialize(ingest.production_table(_tables(spark, folder)), "production")


# Files and loading


def route_drop_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Target table and arrival rank of every dropped file."""
    return files.route_drop_files(_tables(spark, folder).files)


def normalize_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text of both logs with the date it names, or NULL."""
    lookup = date_lookup(date_texts(_tables(spark, folder)), "date")
    return lookup.select(F.col("date").alias("date_text"), "parsed")


def validate_production_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of production-routed files, accepted and typed or rejected with a reason."""
    return validate.validate_production_lines(_tables(spark, folder))


def validate_delivery_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of delivery-routed files, accepted and typed or rejected with a reason."""
    return validate.validate_delivery_lines(_tables(spark, folder))


def production_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The production table: first accepted line per (date, SKU) in arrival order."""
    return _production(spark, folder)


def delivery_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery table: every accepted delivery line, repeats kept."""
    return ingest.delivery_table(_tables(spark, folder))


def delivery_table_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicating delivery load: first line per (date, SKU, store)."""
    return ingest.delivery_table_dedup(_tables(spark, folder))


def production_table_raw_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The production table keyed on the date text as written."""
    return ingest.production_table_raw_key(_tables(spark, folder))


def load_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file: lines read, inserted, duplicate and rejected."""
    return ingest.load_ledger(_tables(spark, folder))


def reject_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines by target and reason."""
    return ingest.reject_summary(_tables(spark, folder))


def landing_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unique stamped landing name of every file that loads."""
    return files.landing_names(_tables(spark, folder).files)


# Production analytics


def production_row_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with good units and defect percentage."""
    return performance.row_metrics(_production(spark, folder))


def date_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest production date and the rows held."""
    return performance.date_bounds(_production(spark, folder))


def default_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's default review period."""
    return performance.default_period(_production(spark, folder))


def sku_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct SKUs in order with their row counts."""
    return performance.sku_list(_production(spark, folder))


def daily_yield_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plant-wide units and yield for every production day."""
    return performance.daily_yield(_production(spark, folder))


def sku_day_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-SKU volume and defect rate on the latest day, with rankings."""
    return performance.sku_day_performance(_production(spark, folder))


def sku_period_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-SKU volume and defect rate over the default period, with rankings."""
    return performance.sku_period_performance(_production(spark, folder))


def sku_period_report_job(
    spark: SparkSession, folder: str, start: str = "2023-07-01", end: str = "2024-06-30"
) -> DataFrame:
    """Per-SKU volume and defect rate over a stated period, for every other SKU of the list."""
    production = _production(spark, folder)
    skus = performance.sku_list(production).filter("position % 2 = 1")
    return performance.sku_period_report(production, skus, start, end)


def sku_cumulative_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-SKU volume and defect rate over all history, with rankings."""
    return performance.sku_cumulative_performance(_production(spark, folder))


def dashboard_sku_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's day, period and cumulative SKU tables."""
    return performance.dashboard_sku_views(_production(spark, folder))


def running_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's cumulative units and rate at every date it has a row."""
    return performance.running_totals(_production(spark, folder))


def sku_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's daily defect-rate series in date order."""
    return performance.sku_history(_production(spark, folder))


def monthly_category_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units, yield and defect-rate statistics of every month and product category."""
    return performance.monthly_category_statistics(_production(spark, folder))


# Reports


def latest_day_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the latest production day."""
    return reports.latest_day_rows(_production(spark, folder))


def report_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report's executive summary."""
    return reports.report_summary(_production(spark, folder))


def report_sku_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report's SKU table, worst first."""
    return reports.report_sku_table(_production(spark, folder))


def daily_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard scorecard for the latest day and all SKUs."""
    return reports.daily_scorecard(_production(spark, folder))


def reject_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard reject table for the latest day and all SKUs."""
    return reports.reject_table(_production(spark, folder))


def report_summary_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The executive summary rebuilt for every production day."""
    return reports.report_summary_history(_production(spark, folder))


def daily_reject_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's SKUs ranked by reject rate."""
    return reports.daily_reject_ranking(_production(spark, folder))


def daily_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-day report: summary labels on every ranked SKU row."""
    return reports.daily_report(_production(spark, folder))


def weekly_management_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The management meeting's figures for every week."""
    t = validate.with_dates(_tables(spark, folder))
    production = materialize(ingest.production_table(t), "production")
    return reports.weekly_management_report(production, ingest.delivery_table(t))


def reports_as_sent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's figures as first reported, against its final ones."""
    t = _tables(spark, folder)
    return reports.reports_as_sent(_winners(t), t.files)


# SPC


def spc_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's centre line, sigma and UCL."""
    return spc.spc_limits(_production(spark, folder))


def spc_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each SKU's latest rate breaks its three-sigma limit."""
    return spc.spc_status(_production(spark, folder))


def spc_status_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """The control check as it stood at the start of the default review period."""
    p = _production(spark, folder)
    return spc.spc_status_as_of(p, performance.default_period_start(p))


def spc_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Control-chart points with each SKU's mean and UCL."""
    return spc.spc_series(_production(spark, folder))


def spc_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of every SKU on each of its days."""
    return spc.spc_history(_production(spark, folder))


def spc_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts: one per breached SKU."""
    return spc.spc_alerts(spc.spc_status(_production(spark, folder)))


def spc_alert_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert daily checks would have raised, in date order."""
    return spc.spc_alert_history(spc.spc_history(_production(spark, folder)))


def spc_breach_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs ranked by breach days over their history."""
    return spc.spc_breach_counts(spc.spc_history(_production(spark, folder)))


def spc_moving_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Control-chart points with the limits of their own day and today's."""
    return spc.spc_moving_limits(_production(spark, folder))


def spc_alert_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts as sent after each load, against those the full data supports."""
    return spc.spc_alert_audit(_winners(_tables(spark, folder)))


# Cross-checks


def delivery_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered against good units per (date, SKU), classified."""
    t = validate.with_dates(_tables(spark, folder))
    production = materialize(ingest.production_table(t))
    return reconcile.delivery_reconciliation(production, ingest.delivery_table(t))


def delivery_store_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's share of a day's deliveries and of what exceeded good units."""
    t = validate.with_dates(_tables(spark, folder))
    production = materialize(ingest.production_table(t), "production")
    return reconcile.delivery_store_shares(production, ingest.delivery_table(t))


def missing_production_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Working days without a row, per SKU, in the default period."""
    return reconcile.missing_production_days(_production(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that arrived after later dates were loaded."""
    return reconcile.late_arrivals(_winners(_tables(spark, folder)))


def production_key_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Production keys whose accepted copies disagree."""
    t = _tables(spark, folder)
    accepted = validate.distinct_lines(ingest.accepted_lines(t, PRODUCTION), line_numbers(t))
    return reconcile.production_key_conflicts(accepted)


def repeated_delivery_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery records stored more than once."""
    return reconcile.repeated_delivery_lines(ingest.delivery_table(_tables(spark, folder)))


def standard_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The standard spelling of every SKU and store name."""
    t = _tables(spark, folder)
    lines = [
        validate.distinct_lines(ingest.accepted_lines(t, x), line_numbers(t)) for x in (PRODUCTION, DELIVERY)
    ]
    return names.standard_names(*lines)


def redropped_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exports dropped again under a new file id, and the units they double."""
    return redrops.redropped_files(_tables(spark, folder))


# Stored loads and the daily run


def _loaded_warehouse(spark: SparkSession, folder: str, **options) -> Warehouse:
    tables = _tables(spark, folder)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"), LoadOptions(**options))
    warehouse.load_batch(tables, warehouse.new_files(tables.files), warehouse.next_batch_id())
    return warehouse


def ingest_production_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every production export into a new warehouse; return its production table."""
    return _loaded_warehouse(spark, folder, targets=(PRODUCTION,), sums=()).production()


def ingest_delivery_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery export into a new warehouse; return its delivery table."""
    return _loaded_warehouse(spark, folder, targets=(DELIVERY,), sums=()).deliveries()


def ingest_delivery_files_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load deliveries keeping the first line per (date, SKU, store)."""
    options = {"targets": (DELIVERY,), "sums": (), "dedupe_deliveries": True}
    return _loaded_warehouse(spark, folder, **options).deliveries()


def ingest_production_raw_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load production keyed on the date text as written."""
    options = {"targets": (PRODUCTION,), "sums": (), "production_key": "text"}
    return _loaded_warehouse(spark, folder, **options).production()


def daily_operations(warehouse: Warehouse, tables: DropTables) -> DataFrame:
    """One run of the daily sequence on ``warehouse``: load, check, report.

    New files load first; the SPC check then reads the stored production
    table and stores new alerts; the report is built from the same table.
    A failure in loading does not stop the later steps, which then run on
    what is stored.
    """
    warehouse.declare()
    try:
        fresh = warehouse.new_files(tables.files)
        warehouse.load_batch(tables, fresh, warehouse.next_batch_id())
    except Exception:  # a bad batch must not stop the check and the report
        logging.getLogger(__name__).exception("loading new files failed")
    warehouse.check_spc()
    checked = warehouse.spc_status.agg(
        F.count(F.lit(1)).alias("skus_checked"),
        F.count_if("is_breached").alias("skus_breached"),
    )
    summary = reports.report_summary(warehouse.production(), signed=True).select(
        "report_date",
        "qty_produced",
        "qty_good",
        "yield_pct",
    )
    # Both sides have one row, so the cross product is a single row.
    return summary.join(F.broadcast(checked), how="inner")


def daily_operations_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load new exports, check every SKU, build the latest-day report; one summary row."""
    tables = _tables(spark, folder)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return daily_operations(warehouse, tables)


def spc_monitor_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports, check every SKU and store alerts; return the current alerts."""
    return _loaded_warehouse(spark, folder, targets=(PRODUCTION,), sums=("rate_sums",)).check_spc()


def daily_report_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports and build the latest-day report rows with labels."""
    return _loaded_warehouse(spark, folder, targets=(PRODUCTION,), sums=()).daily_report()


# Exports


def export_production_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the production table as drop-folder CSV; return the files read back."""
    from plantline.sources.csv_files import export_production

    return export_production(_production(spark, folder), new_work_dir(spark, "export"))


def export_delivery_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivery table as drop-folder CSV; return the files read back."""
    from plantline.sources.csv_files import export_deliveries

    deliveries = ingest.delivery_table(_tables(spark, folder))
    return export_deliveries(deliveries, new_work_dir(spark, "export"))
