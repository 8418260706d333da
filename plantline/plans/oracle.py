"""DuckDB SQL that restates what each job returns, used to test the Spark jobs.

``sql/tables.sql`` restates the loading rules over the three drop-folder
tables (registered as views named ``drop_files``, ``production_log`` and
``delivery_log``); each other ``sql/*.sql`` file continues its WITH list
with the final SELECT of one result.
"""

from __future__ import annotations

from importlib import resources

# Job name to the SQL file (without suffix) that states its result.
SQL_FOR_QUERY = {
    "route_drop_files": "route_drop_files",
    "normalize_dates": "normalize_dates",
    "validate_production_lines": "validate_production_lines",
    "validate_delivery_lines": "validate_delivery_lines",
    "ingest_production_files": "production_table",
    "ingest_delivery_files": "delivery_table",
    "ingest_delivery_files_dedup": "delivery_table_dedup",
    "ingest_production_raw_key": "production_table_raw_key",
    "load_ledger": "load_ledger",
    "reject_summary": "reject_summary",
    "landing_names": "landing_names",
    "spc_monitor_run": "spc_alerts",
    "production_row_metrics": "production_row_metrics",
    "date_bounds": "date_bounds",
    "default_period": "default_period",
    "sku_list": "sku_list",
    "daily_yield": "daily_yield",
    "running_totals": "running_totals",
    "sku_history": "sku_history",
    "spc_limits": "spc_limits",
    "spc_status": "spc_status",
    "spc_alerts": "spc_alerts",
    "spc_history": "spc_history",
    "latest_day_rows": "latest_day_rows",
    "report_summary": "report_summary",
    "report_sku_table": "report_sku_table",
    "daily_reject_ranking": "daily_reject_ranking",
    "delivery_reconciliation": "delivery_reconciliation",
    "repeated_delivery_lines": "repeated_delivery_lines",
    "production_key_conflicts": "production_key_conflicts",
    "missing_production_days": "missing_production_days",
    "sku_day_performance": "sku_day_performance",
    "sku_period_performance": "sku_period_performance",
    "sku_period_performance_custom": "sku_period_report",
    "sku_cumulative_performance": "sku_cumulative_performance",
    "daily_scorecard": "daily_scorecard",
    "reject_table": "reject_table",
    "report_summary_history": "report_summary_history",
    "spc_status_as_of": "spc_status_as_of",
    "spc_series": "spc_series",
    "spc_alert_history": "spc_alert_history",
    "spc_breach_counts": "spc_breach_counts",
    "late_arrivals": "late_arrivals",
    "export_production_csv": "export_production_csv",
    "export_delivery_csv": "export_delivery_csv",
    "daily_report_run": "daily_report_run",
    "dashboard_sku_views": "dashboard_sku_views",
    "spc_chart_points_with_limits_history": "spc_moving_limits",
    "delivery_store_shares": "delivery_store_shares",
    "weekly_management_report": "weekly_management_report",
    "reports_as_sent": "reports_as_sent",
    "spc_alert_audit": "spc_alert_audit",
    "redropped_files": "redropped_files",
    "monthly_category_statistics": "monthly_category_statistics",
    "standard_names": "standard_names",
}


def _read(name: str) -> str:
    return resources.files("plantline.plans").joinpath(f"sql/{name}.sql").read_text()


def sql_for(name: str) -> str:
    """Full DuckDB query text for result ``name`` (a key of ``SQL_FOR_QUERY``)."""
    return _read("tables").rstrip() + "\n" + _read(SQL_FOR_QUERY[name])


def queries() -> dict[str, str]:
    """Every job name with its DuckDB SQL."""
    return {name: sql_for(name) for name in SQL_FOR_QUERY}
