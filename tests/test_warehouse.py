"""What a stored warehouse shows its readers, load by load."""

from __future__ import annotations

from datetime import date

import pytest

from plantline.operators import performance, reconcile, spc
from plantline.plans.jobs import daily_operations
from plantline.plans.warehouse import Warehouse
from plantline.session import new_work_dir
from tests.helpers import at, drop_tables

# Made-up exports: two weeks of three SKUs, of which one has the same rate every day.
WEEKS = [
    (
        1,
        "production_1.csv",
        at("2024-01-14 06:00:00"),
        "p",
        [f"2024-01-{d:02d},{sku},Bun,{made},{bad}" for d in range(1, 13) for sku, made, bad in
         [("SKU_A", 1000, 10 + d % 3), ("SKU_B", 700, 21), ("SKU_C", 0, 0)]],
    ),
    (2, "delivery_1.csv", at("2024-01-14 06:00:01"), "d", ["2024-01-12,SKU_A,Store_001,990", "2024-02-01,SKU_Z,Store_001,5"]),
]
LATE = [
    (3, "production_2.csv", at("2024-01-21 06:00:00"), "p", ["2024-01-13,SKU_A,Bun,1000,400", "2024-01-13,SKU_B,Bun,300,9", "2024-01-12,SKU_A,Bun,5,5"]),
    (4, "delivery_2.csv", at("2024-01-21 06:00:01"), "d", ["2024-01-12,SKU_A,Store_002,3", "2024-01-12,SKU_A,Store_003,4"]),
]


@pytest.fixture(scope="module")
def tables(spark):
    return drop_tables(spark, WEEKS + LATE)


def _rows(frame) -> list[tuple]:
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in frame.collect()), key=str)


def _shown(warehouse) -> list[list[tuple]]:
    results = [warehouse.production(), warehouse.deliveries(), warehouse.ledger(), warehouse.daily_yield(), warehouse.reconciliation()]
    return [_rows(frame) for frame in results]


def test_sums_equal_results_over_all_rows_and_grow_by_what_a_load_brings(spark, tables):
    warehouse = Warehouse(spark, new_work_dir(spark, "sums"))
    warehouse.load_batch(tables, tables.files.filter("file_id <= 2"), 1)
    assert warehouse.check_spc().count() == 0
    before = {name: warehouse.table(name).count() for name in ("day_sums", "pair_sums", "rate_sums")}
    for _ in range(2):  # the second time as after a crash
        warehouse.load_batch(tables, tables.files.filter("file_id > 2"), 2)
        grown = {name: warehouse.table(name).count() - n for name, n in before.items()}
        # One new day; two pairs produced and one delivered again; two SKUs.
        assert grown == {"day_sums": 1, "pair_sums": 3, "rate_sums": 2}
        production = warehouse.production()
        assert _rows(warehouse.daily_yield()) == _rows(performance.daily_yield(production))
        expected = reconcile.delivery_reconciliation(production, warehouse.deliveries())
        assert _rows(warehouse.reconciliation()) == _rows(expected)
        assert ("2024-01-12", "SKU_A", 990, 997, 7, "over_delivered") in [
            (str(r[0]), *r[1:]) for r in warehouse.reconciliation().collect()
        ]
        assert [r.sku for r in warehouse.check_spc().collect()] == ["SKU_A"]
        assert _rows(warehouse.spc_status) == _rows(spc.spc_status(production))
    assert warehouse.table("alerts").count() == 1


def test_equal_rates_never_breach_whatever_rounding_leaves(spark):
    def part(days, made, bad):
        rows = [(date(2024, 1, d), "S", made, bad) for d in days]
        return spc.rate_sums(spark.createDataFrame(rows, "production_date date, sku string, qty_produced bigint, qty_defective bigint"))

    parts = [part(range(1, 8), 300, 7), part(range(8, 15), 300, 7), part([15], 900, 21), part([16], 0, 0)]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    row = spc.status_of_sums(merged).first()
    assert (row.n_obs, row.sigma, row.latest_defect_pct, row.is_breached) == (16, 0.0, None, False)


@pytest.mark.parametrize("broken", ["rejects", "production", "deliveries", "ledger", "rate_sums", "files", "loads"])
def test_readers_see_nothing_of_a_failed_load(spark, tables, monkeypatch, stored_week, broken):
    warehouse, before = stored_week
    write, complete = Warehouse._write_batch, Warehouse._complete_load

    def fail_at(name):
        if name == broken:
            raise OSError("storage is full")

    monkeypatch.setattr(Warehouse, "_write_batch", lambda self, name, rows: (fail_at(name), write(self, name, rows)))
    monkeypatch.setattr(Warehouse, "_complete_load", lambda self, *load: (fail_at("loads"), complete(self, *load)))
    with pytest.raises(OSError):
        warehouse.load_batch(tables, warehouse.new_files(tables.files), warehouse.next_batch_id())
    assert _shown(warehouse) == before
    assert warehouse.new_files(tables.files).count() == 2


@pytest.fixture(scope="module")
def stored_week(spark, tables):
    warehouse = Warehouse(spark, new_work_dir(spark, "week"))
    warehouse.load_batch(tables, tables.files.filter("file_id <= 2"), 1)
    return warehouse, _shown(warehouse)


def test_a_period_reads_its_months_only(spark, stored_week, capsys):
    warehouse, _ = stored_week
    days = warehouse.deliveries(date(2024, 1, 12), date(2024, 1, 31))
    assert [r.qty_delivered for r in days.collect()] == [990]
    days.explain()
    scan = next(line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line and "delivery_date" in line)
    filters = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "month" in filters and "2024-01-01" in filters


def test_daily_run_reports_what_is_stored_when_a_load_fails(spark, tables, monkeypatch):
    warehouse = Warehouse(spark, new_work_dir(spark, "daily"))
    first = type(tables)(tables.files.filter("file_id <= 2"), tables.production_log, tables.delivery_log)
    assert _rows(daily_operations(warehouse, first)) == [(date(2024, 1, 12), 1700, 1669, 98.176471, 3, 0)]
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_complete_load", lambda *load: 1 / 0)
        assert _rows(daily_operations(warehouse, tables))[0][0] == date(2024, 1, 12)
    for _ in range(2):  # the second run finds no new files
        assert _rows(daily_operations(warehouse, tables)) == [(date(2024, 1, 13), 1300, 891, 68.538462, 3, 1)]
    assert warehouse.table("alerts").count() == 1
