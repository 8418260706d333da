"""Builders of small drop-folder tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from plantline.sources.drop_tables import (
    DELIVERY_LOG_SCHEMA,
    DROP_FILES_SCHEMA,
    PRODUCTION_LOG_SCHEMA,
    DropTables,
)

PRODUCTION_HEADER = "date,sku,category,qty_produced,qty_defective"
DELIVERY_HEADER = "date,sku,store_id,qty_delivered"


def split_line(line: str, width: int) -> list[str | None]:
    """Split a CSV data line into ``width`` columns plus ``extra``, as the tables hold it."""
    fields = line.split(",")
    cols = fields[:width] + [None] * max(0, width - len(fields))
    extra = ",".join(fields[width:]) if len(fields) > width else None
    return [*cols, extra]


def drop_tables(spark: SparkSession, files: list[tuple]) -> DropTables:
    """``files``: (file_id, name, dropped_at, kind, [lines]) with kind 'p' or 'd'."""
    drop_rows, prod_rows, deliv_rows = [], [], []
    for file_id, name, dropped_at, kind, lines in files:
        header = PRODUCTION_HEADER if kind == "p" else DELIVERY_HEADER
        drop_rows.append((file_id, name, dropped_at, header))
        for i, line in enumerate(lines, start=1):
            if kind == "p":
                prod_rows.append((file_id, i, *split_line(line, 5)))
            else:
                deliv_rows.append((file_id, i, *split_line(line, 4)))
    return DropTables(
        files=spark.createDataFrame(drop_rows, DROP_FILES_SCHEMA),
        production_log=spark.createDataFrame(prod_rows, PRODUCTION_LOG_SCHEMA),
        delivery_log=spark.createDataFrame(deliv_rows, DELIVERY_LOG_SCHEMA),
    )


def production_frame(spark: SparkSession, rows: list[tuple]):
    """A production table from (date, sku, produced, defective) tuples."""
    data = [
        (dt.date.fromisoformat(d), sku, "Cake", p, q, 1, i) for i, (d, sku, p, q) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "production_date date, sku string, category string, qty_produced bigint, "
        "qty_defective bigint, file_id bigint, line_no int",
    )


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
