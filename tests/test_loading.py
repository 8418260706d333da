"""Routing, line checks, first-write-wins loading and the load ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantline.functions.dates import parse_date_text
from plantline.functions.fields import parse_quantity
from plantline.operators import files as file_ops
from plantline.operators import ingest, validate
from plantline.plans.warehouse import LoadOptions, Warehouse
from plantline.session import new_work_dir
from tests.helpers import at, drop_tables

PRODUCTION_A = [
    "2024-03-09,SKU_A,Cake,100,5",
    "2024-03-09,SKU_A,Cake,999,9",
    "3/9/2024,SKU_A,Cake,200,2",
    "2024-03-09,SKU_B,Bun,,1",
    "2024-03-09,SKU_B,Bun,300.0,3",
    "2024-03-09,NA,Bun,10,1",
    "junk,SKU_C,Loaf,10,1",
    "2024-03-09,SKU_D,Loaf,10",
]


def _tables(spark):
    return drop_tables(
        spark,
        [
            (1, "production_a.csv", at("2024-03-10 08:00:00"), "p", PRODUCTION_A),
            (2, "my_delivery.csv", at("2024-03-10 09:00:00"), "d",
             ["2024-03-09,SKU_A,Store_001,5", "2024-03-09,SKU_A,Store_001,5", "x,SKU_A,Store_002,1"]),
            (3, "production_a.csv", at("2024-03-11 08:00:00"), "p", PRODUCTION_A),
            (4, "deliveries.csv", at("2024-03-11 09:00:00"), "d", ["2024-03-09,SKU_A,Store_003,7"]),
        ],
    )


def test_routing_by_name(spark):
    names = [
        "Production2.csv", "PRODUCTION.CSV", "my_delivery.csv", "production_delivery.csv",
        "deliveries.csv", "sub/production.csv", "production.csv.bak", "production.csv ",
    ]
    rows = [(i, n, at("2024-01-01 00:00:00"), "h") for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "file_id bigint, file_name string, dropped_at timestamp_ntz, header string")
    got = {r["file_name"]: r["target"] for r in file_ops.route_drop_files(df).collect()}
    assert got == {
        "Production2.csv": "production",
        "PRODUCTION.CSV": "production",
        "my_delivery.csv": "delivery",
        "production_delivery.csv": "production",
        "deliveries.csv": "ignored",
        "sub/production.csv": "ignored",
        "production.csv.bak": "ignored",
        "production.csv ": "ignored",
    }


def test_line_outcomes(spark):
    t = _tables(spark)
    rows = {
        (r["file_id"], r["line_no"]): r
        for r in validate.validate_production_lines(t).collect()
    }
    reasons = [rows[(1, i)]["reason"] for i in range(1, 9)]
    assert reasons == [None, None, None, "missing_field", None, "missing_field", "bad_date",
                       "wrong_width"]
    assert rows[(1, 5)]["qty_produced"] == 300
    assert rows[(1, 4)]["sku"] is None


def test_first_write_wins_and_ledger(spark):
    t = _tables(spark)
    table = {(r["production_date"], r["sku"]): r for r in ingest.production_table(t).collect()}
    assert set(table) == {(dt.date(2024, 3, 9), "SKU_A"), (dt.date(2024, 3, 9), "SKU_B")}
    assert table[(dt.date(2024, 3, 9), "SKU_A")]["qty_produced"] == 100
    assert table[(dt.date(2024, 3, 9), "SKU_B")]["qty_produced"] == 300
    ledger = {r["file_id"]: r for r in ingest.load_ledger(t).collect()}
    first = ledger[1]
    assert (first["lines_read"], first["inserted"], first["duplicate"], first["rejected"]) == (8, 2, 2, 4)
    again = ledger[3]
    assert (again["lines_read"], again["inserted"], again["duplicate"], again["rejected"]) == (8, 0, 4, 4)
    deliv = ledger[2]
    assert (deliv["lines_read"], deliv["inserted"], deliv["duplicate"], deliv["rejected"]) == (3, 2, 0, 1)
    assert 4 not in ledger
    for r in ledger.values():
        assert r["lines_read"] == r["inserted"] + r["duplicate"] + r["rejected"]


def test_raw_key_loads_one_day_twice(spark):
    t = _tables(spark)
    raw = ingest.production_table_raw_key(t).filter(F.col("sku") == "SKU_A").collect()
    assert sorted(r["date_text"] for r in raw) == ["2024-03-09", "3/9/2024"]


def test_delivery_repeats_kept_and_dedup_mode(spark):
    t = _tables(spark)
    assert ingest.delivery_table(t).count() == 2
    assert ingest.delivery_table_dedup(t).count() == 1


def test_copies_of_a_line_count_once(spark):
    t = _tables(spark)
    doubled = t.__class__(
        files=t.files,
        production_log=t.production_log.unionByName(t.production_log),
        delivery_log=t.delivery_log.unionByName(t.delivery_log),
    )
    assert validate.validate_production_lines(doubled).count() == 16
    assert ingest.delivery_table(doubled).count() == 2
    assert ingest.production_table(doubled).count() == 2


def test_landing_names_are_unique(spark):
    rows = [
        (1, "delivery_log.csv", at("2024-01-07 06:15:02"), "h"),
        (2, "delivery_log.csv", at("2024-01-07 06:15:02.5"), "h"),
        (3, "delivery_log.csv", at("2024-01-14 06:15:02"), "h"),
        (4, "noext_production", at("2024-01-14 06:15:02"), "h"),
        (5, "production.csv", at("2024-01-14 06:15:02"), "h"),
    ]
    df = spark.createDataFrame(rows, "file_id bigint, file_name string, dropped_at timestamp_ntz, header string")
    got = {r["file_id"]: r["landing_name"] for r in file_ops.landing_names(df).collect()}
    assert got == {
        1: "delivery_log_20240107_061502.csv",
        2: "delivery_log_20240107_061502_2.csv",
        3: "delivery_log_20240114_061502.csv",
        5: "production_20240114_061502.csv",
    }


def test_warehouse_batches_equal_one_load_and_replay_is_idempotent(spark):
    t = _tables(spark)
    wh = Warehouse(spark, new_work_dir(spark, "test-warehouse"))
    first = t.files.filter(F.col("file_id") <= 2)
    second = t.files.filter(F.col("file_id") > 2)
    wh.load_batch(t, first, 1)
    wh.load_batch(t, second, 2)
    wh.load_batch(t, second, 2)  # a replay after a crash
    expected = ingest.production_table(t)
    assert wh.production().exceptAll(expected).count() == 0
    assert expected.exceptAll(wh.production()).count() == 0
    assert wh.deliveries().count() == 2
    ledger = {r["file_id"]: r for r in wh.ledger().collect()}
    assert (ledger[3]["inserted"], ledger[3]["duplicate"]) == (0, 4)
    assert wh.ledger().count() == 3
    names = [r["landing_name"] for r in wh.table("files").collect()]
    assert len(names) == len(set(names)) == 3


def test_warehouse_spc_alerts_stored_once(spark):
    # Eleven days of one SKU; the last day breaks its limit.
    days = [f"2024-01-{d:02d}" for d in range(1, 12)]
    lines = [f"{d},SKU_X,Cake,1000,20" for d in days[:10]] + [f"{days[10]},SKU_X,Cake,1000,500"]
    t = drop_tables(spark, [(1, "production_1.csv", at("2024-01-12 00:00:00"), "p", lines)])
    wh = Warehouse(spark, new_work_dir(spark, "test-alerts"), LoadOptions())
    wh.load_batch(t, t.files, 1)
    assert wh.check_spc().count() == 1
    wh.check_spc()
    stored = wh.table("alerts").collect()
    assert len(stored) == 1
    assert stored[0]["subject"] == "URGENT: SPC Control Limit Breached - SKU_X"


_STORED = ["production", "deliveries", "rejects", "ledger", "files"]


def _stored(warehouse):
    return {name: sorted(map(str, warehouse.table(name).collect())) for name in _STORED}


def _load_new(warehouse, tables):
    warehouse.load_batch(tables, warehouse.new_files(tables.files), warehouse.next_batch_id())


@pytest.mark.parametrize("broken", _STORED)
def test_failed_load_is_made_good_by_the_next(spark, monkeypatch, broken):
    tables = _tables(spark)
    clean = Warehouse(spark, new_work_dir(spark, "clean"))
    _load_new(clean, tables)
    warehouse = Warehouse(spark, new_work_dir(spark, "broken"))
    write = Warehouse._write_batch

    def fail(self, name, rows):
        if name == broken:
            raise OSError("storage is full")
        write(self, name, rows)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_write_batch", fail)
        with pytest.raises(OSError):
            _load_new(warehouse, tables)
    _load_new(warehouse, tables)
    assert _stored(warehouse) == _stored(clean)


def test_loading_files_again_changes_nothing(spark):
    tables = _tables(spark)
    warehouse = Warehouse(spark, new_work_dir(spark, "again"))
    warehouse.load_batch(tables, tables.files, 1)
    before = _stored(warehouse)
    warehouse.load_batch(tables, tables.files, 2)
    assert _stored(warehouse) == before


def test_texts_are_matched_whole(spark):
    fields = spark.createDataFrame([("500\n", "2024-03-09\n"), ("500", "2024-03-09")], "q string, d string")
    got = fields.select(parse_quantity(F.col("q")), parse_date_text(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (500, dt.date(2024, 3, 9))]


def test_quantities_of_digits_only_read_like_any_other(spark):
    texts = {"7": 7, " 007 ": 7, "9" * 18: 10**18 - 1, str(2**63 - 1): 2**63 - 1, str(2**63): None}
    texts |= {"-7": -7, "7.0": 7, "+7": None, "7 7": None, "7\n": None, "": None}
    fields = spark.createDataFrame([(text,) for text in texts], "q string")
    got = fields.select("q", parse_quantity(F.col("q")).alias("n")).collect()
    assert {row.q: row.n for row in got} == texts


def test_plain_digits_are_not_matched_with_a_pattern(spark):
    quantity = parse_quantity(F.col("q"))
    plan = spark.range(1).select(F.col("id").cast("string").alias("q")).select(quantity)
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("ltrim(") < text.index("regexp_extract")
