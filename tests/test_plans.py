"""Plan checks: no Python in the row path, pruned scans, no single-task windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantline.operators import ingest, names, ordering, performance, reconcile, spc, validate
from plantline.plans import warehouse as stored_loads
from plantline.plans.warehouse import LoadOptions, Warehouse
from plantline.session import load_settings, materialize
from plantline.sources.drop_tables import read_drop_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_production_plan_runs_without_python(spark, small_dir):
    p = ingest.production_table(read_drop_tables(spark, small_dir))
    plan = _plan(spc.spc_status(p))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    t = read_drop_tables(spark, small_dir)
    plan = _plan(t.files.select("file_id", "file_name"))
    assert "ReadSchema: struct<file_id:bigint,file_name:string>" in plan


def test_ranks_do_not_use_an_unpartitioned_window_on_rows(spark, small_dir, monkeypatch):
    stored = []

    def store(df, *where):
        stored.append(_plan(df))
        return materialize(df, *where)

    monkeypatch.setattr(ordering, "materialize", store)
    p = ingest.production_table(read_drop_tables(spark, small_dir))
    plan = _plan(performance.sku_list(p))
    # The rows are sorted by range where they are stored, without any window.
    assert "rangepartitioning" in stored[0].lower() and "Window" not in stored[0]
    # Only the counts of the partitions meet in one task.
    single = plan.split("Exchange SinglePartition")[1:]
    assert len(single) == 1 and "HashAggregate(keys=[_part" in single[0].split("\n")[1]


def test_lines_without_copies_are_not_shuffled(spark, small_dir):
    plan = _plan(validate.validate_delivery_lines(read_drop_tables(spark, small_dir)))
    assert "Exchange hashpartitioning" not in plan and "HashAggregate" not in plan


def test_standard_names_reads_the_lines_once(spark, small_dir):
    t = read_drop_tables(spark, small_dir)
    lines = [ingest.accepted_lines(t, target) for target in ("production", "delivery")]
    assert "delivery_log" not in _plan(names.standard_names(*lines))


def test_repeated_deliveries_are_shuffled_once(spark):
    schema = "delivery_date date, sku string, store_id string, qty_delivered bigint, file_id bigint"
    plan = _plan(reconcile.repeated_delivery_lines(spark.createDataFrame([], schema).repartition(2)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_first_deliveries_keep_ranges_of_dates(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), LoadOptions(dedupe_deliveries=True))
    warehouse.declare()
    accepted = ingest.accepted_lines(read_drop_tables(spark, small_dir), "delivery")
    plan = _plan(warehouse._new_deliveries(accepted, 1))
    assert "rangepartitioning(delivery_date" in plan
    assert "hashpartitioning" not in plan.split("rangepartitioning(delivery_date")[0]


@pytest.fixture
def no_size_limit_met(spark):
    """Every table counts as too large for Spark to send it to the tasks by itself."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("lines", [validate.validate_delivery_lines, ingest.delivery_table])
def test_lines_stay_in_place_however_many_files_there_are(spark, small_dir, no_size_limit_met, lines):
    plan = _plan(lines(read_drop_tables(spark, small_dir)))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_loads_keep_lines_in_place(spark, small_dir, no_size_limit_met, tmp_path, monkeypatch):
    plans = {}

    def store(df, label, under):
        plans[label] = _plan(df)
        return materialize(df, label, under)

    monkeypatch.setattr(stored_loads, "materialize", store)
    tables = read_drop_tables(spark, small_dir)
    warehouse = Warehouse(spark, str(tmp_path), LoadOptions(targets=("delivery",), sums=()))
    warehouse.load_batch(tables, tables.files, 1)
    assert "Exchange hashpartitioning" not in plans["delivery_copies"]


def test_accepted_lines_are_checked_once(spark, small_dir):
    # A reason would be worked out anew for every value that depends on it.
    plan = _plan(ingest.accepted_lines(read_drop_tables(spark, small_dir), "delivery"))
    assert validate.WRONG_WIDTH not in plan


def test_deliveries_are_stored_without_shuffling_or_sorting(spark, small_dir, tmp_path, monkeypatch):
    key, found = "spark.sql.maxConcurrentOutputFileWriters", []
    before, place = spark.conf.get(key), Warehouse._by_month

    def by_month(self, name, rows):
        placed = place(self, name, rows)
        found.append((_plan(placed), int(spark.conf.get(key))))
        return placed

    monkeypatch.setattr(Warehouse, "_by_month", by_month)
    tables = read_drop_tables(spark, small_dir)
    warehouse = Warehouse(spark, str(tmp_path), LoadOptions(targets=("delivery",), sums=()))
    warehouse.load_batch(tables, tables.files, 1)
    [(plan, open_folders)] = found
    assert "Exchange" not in plan and open_folders > 1
    assert spark.conf.get(key) == before


def test_loads_cut_stored_lines_into_more_tasks(spark, tmp_path):
    # One file of about 48 MB.
    numbers = spark.range(6_000_000).select(F.xxhash64("id").alias("n")).coalesce(1)
    numbers.write.parquet(str(tmp_path / "numbers"))

    def tasks():
        return spark.read.parquet(str(tmp_path / "numbers")).rdd.getNumPartitions()

    usual = tasks()
    with load_settings(spark):
        assert tasks() > usual
    assert tasks() == usual
