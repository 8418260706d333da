"""Dashboard views, report datasets and labels on the hand-made table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantline.functions.labels import compact_count_label, count_label, percent_label, sku_label
from plantline.operators import performance, reconcile, reports
from tests.helpers import production_frame

ROWS = [
    ("2024-03-01", "A", 100, 10),
    ("2024-03-02", "A", 900, 9),
    ("2024-03-02", "B", 400, 1),
    ("2024-03-09", "A", 1000, 30),
    ("2024-03-09", "B", 300, 15),
    ("2024-03-09", "C", 0, 0),
]


@pytest.fixture(scope="module")
def table(spark):
    return production_frame(spark, ROWS)


def _by_sku(df):
    return {r["sku"]: r for r in df.collect()}


def test_day_period_cumulative(table):
    day = _by_sku(performance.sku_day_performance(table))
    assert (day["A"]["qty_produced"], day["A"]["defect_rate"]) == (1000, 3.0)
    assert day["B"]["defect_rate"] == 5.0 and day["C"]["defect_rate"] is None
    assert [day[s]["reject_rank"] for s in "BAC"] == [1, 2, 3]
    assert [day[s]["volume_rank"] for s in "CBA"] == [1, 2, 3]
    assert [day[s]["rate_rank"] for s in "ABC"] == [1, 2, 3]
    period = _by_sku(performance.sku_period_performance(table))
    assert period["A"]["qty_produced"] == 1900
    assert period["A"]["defect_rate"] == pytest.approx(2.052632, abs=1e-6)
    cum = _by_sku(performance.sku_cumulative_performance(table))
    assert (cum["A"]["qty_produced"], cum["A"]["qty_defective"]) == (2000, 49)
    assert cum["A"]["defect_rate"] == pytest.approx(2.45)
    assert [cum[s]["defective_rank"] for s in "CBA"] == [1, 2, 3]


def test_sku_selection(table):
    assert performance.sku_day_performance(table, skus=[]).count() == 0
    assert performance.sku_day_performance(table, day="2024-03-05").count() == 0
    assert set(_by_sku(performance.sku_day_performance(table, skus=["C"]))) == {"C"}


def test_bounds_and_default_period(table):
    b = performance.date_bounds(table).first()
    assert (b["min_date"], b["max_date"], b["rows_held"]) == (dt.date(2024, 3, 1), dt.date(2024, 3, 9), 6)
    p = performance.default_period(table).first()
    assert (p["period_start"], p["period_end"]) == (dt.date(2024, 3, 2), dt.date(2024, 3, 9))


def test_report_and_scorecard(table):
    s = reports.report_summary(table).first()
    assert (s["qty_good"], s["good_label"], s["yield_label"]) == (1255, "1,255", "96.5%")
    card = reports.daily_scorecard(table).first()
    assert (card["date_label"], card["good_label"]) == ("March 09, 2024", "1.3k")
    assert reports.daily_scorecard(table, skus=["C"]).first()["yield_pct"] == 0.0
    ranked = [r["sku"] for r in reports.report_sku_table(table).orderBy("rank").collect()]
    assert ranked == ["B", "A", "C"]
    rejects = {r["sku_name"]: r for r in reports.reject_table(table).collect()}
    assert rejects["C"]["defect_rate_label"] is None and rejects["B"]["rank"] == 1
    history = {r["report_date"]: r for r in reports.report_summary_history(table).collect()}
    assert history[dt.date(2024, 3, 9)]["yield_label"] == "96.5%"


def test_running_totals_last_row_equals_cumulative(table):
    rt = performance.running_totals(table).filter(F.col("sku") == "A").orderBy("production_date")
    last = rt.collect()[-1]
    assert (last["cum_produced"], last["cum_defective"]) == (2000, 49)


def test_labels(spark):
    df = spark.createDataFrame(
        [(0.25, 999), (0.35, 1000), (2.45, 1250), (6.25, 1500000), (None, 1234567)],
        "x double, n bigint",
    )
    rows = df.select(
        percent_label("x").alias("p"), compact_count_label("n").alias("c"), count_label("n").alias("t")
    ).collect()
    assert [r["p"] for r in rows] == ["0.2%", "0.3%", "2.5%", "6.2%", None]
    assert [r["c"] for r in rows] == ["999", "1.0k", "1.2k", "1500.0k", "1234.6k"]
    assert rows[-1]["t"] == "1,234,567"
    assert spark.createDataFrame([("SKU_A_SKU_B",)], "s string").select(sku_label("s")).first()[0] == "A_B"


def test_missing_days_and_reconciliation(spark, table):
    missing = reconcile.missing_production_days(table, "2024-03-01", "2024-03-04").collect()
    got = {(r["sku"], r["missing_date"]) for r in missing}
    # 2024-03-03 is a Sunday.
    assert ("A", dt.date(2024, 3, 3)) not in got
    assert ("A", dt.date(2024, 3, 4)) in got and ("B", dt.date(2024, 3, 1)) in got
    deliveries = spark.createDataFrame(
        [(dt.date(2024, 3, 9), "A", "Store_001", 970, 1, 1), (dt.date(2024, 3, 9), "Z", "Store_001", 5, 1, 2)],
        "delivery_date date, sku string, store_id string, qty_delivered bigint, file_id bigint, line_no int",
    )
    rec = {(r["date"], r["sku"]): r["status"] for r in reconcile.delivery_reconciliation(table, deliveries).collect()}
    assert rec[(dt.date(2024, 3, 9), "A")] == "balanced"
    assert rec[(dt.date(2024, 3, 9), "Z")] == "no_production"
    assert rec[(dt.date(2024, 3, 9), "B")] == "under_delivered"


def test_lone_end_means_that_day(spark):
    rows = production_frame(
        spark, [("2024-03-01", "SKU_A", 10, 1), ("2024-03-02", "SKU_A", 30, 3), ("2024-03-04", "SKU_B", 5, 0)]
    )
    got = performance.sku_period_performance(rows, end="2024-03-02").collect()
    assert [(r["sku"], r["qty_produced"]) for r in got] == [("SKU_A", 30)]


def test_period_report_for_a_list_of_skus(spark):
    rows = production_frame(
        spark, [("2024-03-02", "SKU_A", 10, 1), ("2024-03-09", "SKU_A", 30, 3), ("2024-03-04", "SKU_B", 5, 0)]
    )
    skus = spark.createDataFrame([("SKU_A",), ("SKU_A",), ("SKU_X",)], "sku string")
    got = performance.sku_period_report(rows, skus, "2024-03-02", "2024-03-09").collect()
    assert [tuple(r) for r in got] == [("SKU_A", "Mar 02 to Mar 09, 2024", 40, 4, 10.0)]


def test_a_day_with_a_negative_total_has_a_yield_in_the_daily_report_only(spark):
    table = production_frame(spark, [("2024-03-08", "A", 50, 1), ("2024-03-09", "A", -10, -2)])
    assert reports.report_summary(table).first()["yield_pct"] == 0.0
    assert reports.report_summary(table, signed=True).first()["yield_pct"] == 80.0
    assert reports.daily_report(table).first()["yield_label"] == "80.0%"
