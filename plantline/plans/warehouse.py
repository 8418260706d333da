"""A folder of Parquet tables that loads drop-folder exports batch by batch.

Tables (each a Parquet folder under the warehouse root):

``loads``       the load that holds each batch, written last
``files``       every loaded file with its stamped landing name
``production``  first-write-wins production rows, by month
``deliveries``  accepted delivery lines, by month
``rejects``     quarantined lines with their reason
``ledger``      per-file load counts
``day_sums``, ``pair_sums``, ``rate_sums``  what each load adds to the daily yield,
                the delivery reconciliation and the control limits
``alerts``      SPC alerts, one per (sku, alert_date)

Every attempt to load a batch writes under a load id of its own, and counts only
once ``loads`` names it. Readers therefore see whole loads or nothing of them, and
loading a batch again after a crash puts the new attempt in the old one's place.
Batch ids must never be reused for other files; the streaming job guarantees that
through its checkpoint.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import files as file_ops
from plantline.operators import ingest, performance, reconcile, reports, spc
from plantline.operators.validate import check_lines, distinct_lines, stored_dates
from plantline.session import (
    as_lookup,
    load_settings,
    materialize,
    new_work_dir,
    remove_own_folder,
)
from plantline.sources.drop_tables import (
    DELIVERY,
    PRODUCTION,
    DropTables,
    export_lines,
    routed_files,
)

_SCHEMAS = {
    "loads": "load_id string, batch_id bigint",
    "files": "file_id bigint, file_name string, dropped_at timestamp_ntz, target string, "
    "landing_name string",
    "production": "production_date date, sku string, category string, qty_produced bigint, "
    "qty_defective bigint, file_id bigint, line_no int, date_text string",
    "deliveries": "delivery_date date, sku string, store_id string, qty_delivered bigint, "
    "file_id bigint, line_no int",
    "rejects": "target string, file_id bigint, line_no int, dropped_at timestamp_ntz, reason string",
    "ledger": "file_id bigint, file_name string, target string, lines_read bigint, inserted bigint, "
    "duplicate bigint, rejected bigint",
    "day_sums": performance.DAY_SUMS_SCHEMA,
    "pair_sums": reconcile.PAIR_SUMS_SCHEMA,
    "rate_sums": spc.RATE_SUMS_SCHEMA,
    "alerts": "sku string, alert_date date, defect_pct double, ucl double, subject string",
}
# Tables cut by month, with the date that decides; a day's or a period's rows are
# then found without reading the others.
_DATES = {"production": "production_date", "deliveries": "delivery_date"}
_PARTITIONS = {
    name: {"loads": ["batch_id"], "alerts": []}.get(name, ["month", "load_id"] if name in _DATES else ["load_id"])
    for name in _SCHEMAS
}
_PARTITION_TYPES = {"month": "date", "load_id": "string"}
ALL_SUMS = ("day_sums", "pair_sums", "rate_sums")


@dataclass(frozen=True)
class LoadOptions:
    """How a load keys its rows.

    ``production_key``: ``"date"`` keys production on the parsed date;
    ``"text"`` keys it on the date text as written (the literal mode).
    ``dedupe_deliveries``: keep only the first line per (date, SKU, store).
    ``targets``: load only the files of these tables. ``sums``: the sums kept with
    every load; a warehouse must keep them from its first load on.
    """

    production_key: str = "date"
    dedupe_deliveries: bool = False
    targets: tuple[str, ...] = (PRODUCTION, DELIVERY)
    sums: tuple[str, ...] = ALL_SUMS


class Warehouse:
    """The stored tables of one plant under ``root``."""

    def __init__(self, spark: SparkSession, root: str, options: LoadOptions | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.options = options or LoadOptions()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def declare(self) -> None:
        """Create every table that does not exist yet; safe to repeat."""
        paths = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        storage = paths.Path(self.root).getFileSystem(conf)
        for name in _SCHEMAS:
            # Read with its schema, an empty folder is an empty table.
            storage.mkdirs(paths.Path(self.path(name)))

    def _schema(self, name: str) -> str:
        more = [f"{c} {_PARTITION_TYPES[c]}" for c in _PARTITIONS[name] if c in _PARTITION_TYPES]
        return ", ".join([_SCHEMAS[name], *more])

    def _all_rows(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(self.path(name))

    def _complete(self, name: str, but: int | None = None) -> DataFrame:
        """Rows of complete loads, with their partition columns; ``but`` leaves out a batch."""
        loads = self._all_rows("loads")
        if but is not None:
            loads = loads.filter(F.col("batch_id") != but)
        # One short row for each load there ever was.
        return self._all_rows(name).join(F.broadcast(loads.select("load_id")), "load_id", "left_semi")

    def table(self, name: str) -> DataFrame:
        """The stored table ``name``: what complete loads have written."""
        if "load_id" not in _PARTITIONS[name]:
            return self._all_rows(name)
        return self._complete(name).drop(*_PARTITIONS[name])

    def _dated(self, name: str, start: date | None, end: date | None) -> DataFrame:
        rows, day = self._complete(name), F.col(_DATES[name])
        # The month is said too, as it decides which folders are read.
        if start is not None:
            rows = rows.filter((F.col("month") >= start.replace(day=1)) & (day >= start))
        if end is not None:
            rows = rows.filter((F.col("month") <= end) & (day <= end))
        return rows

    def production(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """The production table in its published columns, or its days from ``start`` to ``end``."""
        cols = ingest.PRODUCTION_TABLE_COLUMNS
        if self.options.production_key == "text":
            cols = ["date_text", *cols]
        return self._dated("production", start, end).select(*cols)

    def deliveries(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """The delivery table in its published columns, or its days from ``start`` to ``end``."""
        return self._dated("deliveries", start, end).select(*ingest.DELIVERY_TABLE_COLUMNS)

    def ledger(self) -> DataFrame:
        return self.table("ledger")

    def daily_yield(self) -> DataFrame:
        """The plant's yield of every day, added up from what each load brought."""
        return performance.yield_of_sums(self.table("day_sums"))

    def reconciliation(self) -> DataFrame:
        """Delivered against good units of every day and SKU, added up in the same way."""
        return reconcile.reconciliation_of_sums(self.table("pair_sums"))

    def _by_month(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows of a load with the month that they are stored under."""
        rows = rows.withColumn("month", F.trunc(_DATES[name], "month"))
        # Deliveries are many, so they are written where they are. Production rows are few: a
        # month's rows come together, but never all of a large one into one task.
        return rows.hint("rebalance", F.col("month")) if name == "production" else rows

    def _write_batch(self, name: str, rows: DataFrame) -> None:
        """Add rows, which name their ``load_id``, to a table."""
        if name in _DATES:
            rows = self._by_month(name, rows)
        rows.write.mode("append").partitionBy(*_PARTITIONS[name]).parquet(self.path(name))

    def new_files(self, files: DataFrame) -> DataFrame:
        """Dropped files not loaded by any batch yet."""
        self.declare()
        return files.join(self.table("files").select("file_id"), "file_id", "left_anti")

    def load_batch(self, tables: DropTables, batch_files: DataFrame, batch_id: int) -> None:
        """Load the files of ``batch_files`` (``drop_files`` rows) as batch ``batch_id``.

        Steps: route the files by name, leaving out those that another batch
        has loaded; give each a stamped landing name, unless ``batch_files``
        has a column ``landing_name`` of files already moved; check every line,
        binding fields by position; quarantine rejects; skip production keys
        stored by earlier batches; append the new rows; write the ledger and the
        sums; name the load as complete. If a step fails, nothing has changed for
        readers and the files are still new.
        """
        self.declare()
        staging = new_work_dir(self.spark, f"batch-{batch_id}")
        load_id = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        try:
            with load_settings(self.spark):
                loaded = self._load(tables, batch_files, batch_id, load_id, staging)
            if loaded:
                self._complete_load(batch_id, load_id)
        finally:
            remove_own_folder(self.spark, staging)

    def _complete_load(self, batch_id: int, load_id: str) -> None:
        row = self.spark.range(1).select(
            F.lit(load_id).alias("load_id"), F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        writer = row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(self.path("loads"))

    def _land(self, batch_files: DataFrame, batch_id: int) -> DataFrame:
        """The batch's files that load into a table, with their landing names."""
        stored_files = self._complete("files", but=batch_id)
        routed = routed_files(batch_files).filter(F.col("target").isin(*self.options.targets))
        routed = routed.join(stored_files.select("file_id"), "file_id", "left_anti")
        if "landing_name" in batch_files.columns:
            landing = batch_files.select("file_id", "landing_name")
        else:
            # Landing names: numbered over all files ever landed, in arrival order.
            seen = stored_files.select("file_id", "file_name", "dropped_at").unionByName(
                routed.select("file_id", "file_name", "dropped_at")
            )
            landing = file_ops.landing_names(seen).select("file_id", "landing_name")
        return routed.join(landing, "file_id").select(*_columns("files"))

    def _load(
        self, tables: DropTables, batch_files: DataFrame, batch_id: int, load_id: str, staging: str
    ) -> bool:
        """Write everything about the batch; False if none of its files loads."""
        landed = materialize(self._land(batch_files, batch_id), "landed", staging)
        # The batch's range of file ids lets the scans skip the rest of the logs.
        first, last = landed.agg(F.min("file_id"), F.max("file_id")).first()
        if first is None:
            return False

        files = as_lookup(landed.select("file_id", "dropped_at", "target"))

        def of_batch(log: DataFrame) -> DataFrame:
            return log.filter(F.col("file_id").between(first, last)).join(files, "file_id")

        tables = DropTables(tables.files, of_batch(tables.production_log), of_batch(tables.delivery_log))
        lines = export_lines(tables, ["dropped_at", "target"])
        dates = stored_dates(tables, staging)
        mark = F.lit(load_id)
        checked = {}
        for target in self.options.targets:
            of_target = check_lines(lines.filter(F.col("target") == target).drop("target"), target, dates)
            # Stored with their copies first, so that looking for those reads two columns only.
            stored = materialize(of_target, f"{target}_copies", staging)
            lines_once = distinct_lines(stored, stored, f"{staging}/{target}")
            checked[target] = (
                stored if lines_once is stored else materialize(lines_once, f"{target}_lines", staging)
            )
            rejects = checked[target].filter(F.col("reason").isNotNull()).select(
                F.lit(target).alias("target"), "file_id", "line_no", "dropped_at", "reason"
            )
            self._write_batch("rejects", rejects.withColumn("load_id", mark))

        inserted = {}
        if PRODUCTION in checked:
            rows = self._new_production(checked[PRODUCTION].filter("reason is null"), batch_id)
            inserted[PRODUCTION] = self._store_new("production", rows, load_id)
        if DELIVERY in checked:
            rows = self._new_deliveries(checked[DELIVERY].filter("reason is null"), batch_id)
            inserted[DELIVERY] = self._store_new("deliveries", rows, load_id)
        self._write_batch("ledger", _ledger(landed, checked, inserted).withColumn("load_id", mark))
        self._write_sums(load_id)
        self._write_batch("files", landed.withColumn("load_id", mark))
        return True

    def _store_new(self, name: str, rows: DataFrame, load_id: str) -> DataFrame:
        """Append the load's new rows and return them as stored."""
        self._write_batch(name, rows.select(*_columns(name)).withColumn("load_id", F.lit(load_id)))
        return self._all_rows(name).filter(F.col("load_id") == load_id)

    def _stored_keys(self, name: str, new: DataFrame, key: list[str], batch_id: int) -> DataFrame:
        """Keys that other batches have stored in the months of the new rows."""
        months = new.select(F.trunc(_DATES[name], "month")).distinct().collect()
        stored = self._complete(name, but=batch_id)
        return stored.filter(F.col("month").isin([m[0] for m in months])).select(*key)

    def _new_production(self, accepted: DataFrame, batch_id: int) -> DataFrame:
        """The first line of each key in this batch, without keys stored earlier."""
        # A date text always names the same day, so its rows lie in one month too.
        key = ["date_text" if self.options.production_key == "text" else "production_date", "sku"]
        values = ["production_date", "date_text", "category", "qty_produced", "qty_defective"]
        winners = ingest.first_wins(accepted, key, [c for c in values if c not in key])
        return winners.join(self._stored_keys("production", accepted, key, batch_id), key, "left_anti")

    def _new_deliveries(self, accepted: DataFrame, batch_id: int) -> DataFrame:
        """Every accepted line, or the first of each date, SKU and store."""
        if not self.options.dedupe_deliveries:
            # Files of other batches were left out, so no stored line can repeat.
            return accepted
        key = ["delivery_date", "sku", "store_id"]
        # Nearly every line has a key of its own, so combining them before the shuffle would only
        # sort them twice. A range of keys has few months, so it is stored as it is.
        new = accepted.join(self._stored_keys("deliveries", accepted, key, batch_id), key, "left_anti")
        return ingest.first_wins(new.repartitionByRange(*key), key, ["qty_delivered"])

    def _write_sums(self, load_id: str) -> None:
        """What the load's own rows add to the results that are kept as sums."""
        production, deliveries = (
            self._all_rows(name).filter(F.col("load_id") == load_id) for name in ("production", "deliveries")
        )
        sums = {
            "day_sums": lambda: performance.day_sums(production),
            "pair_sums": lambda: reconcile.pair_sums(production, deliveries),
            "rate_sums": lambda: spc.rate_sums(production),
        }
        for name in self.options.sums:
            self._write_batch(name, sums[name]().withColumn("load_id", F.lit(load_id)))

    def next_batch_id(self) -> int:
        """One more than the highest batch id stored, or 1."""
        self.declare()
        row = self._all_rows("loads").agg(F.max("batch_id")).first()
        return (row[0] or 0) + 1

    def check_spc(self, sigmas: float = spc.SIGMAS, min_obs: int = spc.MIN_OBS) -> DataFrame:
        """Check every SKU in one pass and store alerts not stored before.

        Limits come from the sums kept with every load, so no production rows are
        read. Returns the current alerts. Each (sku, alert_date) is stored once
        however often the check runs.
        """
        self.declare()
        status = spc.status_of_sums(self.table("rate_sums"), sigmas, min_obs)
        self.spc_status = materialize(status, "spc_status")
        current = spc.spc_alerts(self.spc_status)
        stored = self.table("alerts").select("sku", "alert_date")
        fresh = materialize(current.join(stored, ["sku", "alert_date"], "left_anti"), "alerts")
        fresh.write.mode("append").parquet(self.path("alerts"))
        return current

    def daily_report(self) -> DataFrame:
        """The latest-day report over the stored production table."""
        return reports.daily_report(self.production())


def _columns(name: str) -> list[str]:
    return [column.split()[0] for column in _SCHEMAS[name].split(", ")]


def _ledger(
    landed: DataFrame, checked: dict[str, DataFrame], inserted: dict[str, DataFrame]
) -> DataFrame:
    """One row per landed file, header-only files included."""
    lines = reduce(DataFrame.unionByName, [rows.select("file_id", "reason") for rows in checked.values()])
    counts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count("reason").alias("rejected")
    )
    new = reduce(DataFrame.unionByName, [rows.select("file_id") for rows in inserted.values()])
    new = new.groupBy("file_id").agg(F.count(F.lit(1)).alias("inserted"))
    known = landed.join(counts, "file_id", "left").join(new, "file_id", "left")
    known = known.fillna(0, ["lines_read", "rejected", "inserted"])
    duplicate = F.col("lines_read") - F.col("rejected") - F.col("inserted")
    return known.withColumn("duplicate", duplicate).select(*_columns("ledger"))
