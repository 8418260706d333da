"""Loading rules: first-write-wins production keys, appended deliveries, ledger.

Arrival order is ``(dropped_at, file_id, line_no)``. The production table
keeps, for each ``(production_date, sku)``, the first accepted line in that
order; later copies are skipped even when their numbers differ. The winner
is found with ``min`` over a struct led by the arrival order, an aggregate
Spark combines map-side, so a key that holds a large share of the lines
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators.validate import (
    REJECT_REASONS,
    VALUE_COLUMNS,
    checked_lines,
    distinct_lines,
    with_dates,
)
from plantline.sources.drop_tables import (
    DELIVERY,
    PRODUCTION,
    DropTables,
    line_numbers,
    routed_files,
)

ARRIVAL_ORDER = ["dropped_at", "file_id", "line_no"]

PRODUCTION_TABLE_COLUMNS = [
    "production_date", "sku", "category", "qty_produced", "qty_defective", "file_id", "line_no",
]
DELIVERY_TABLE_COLUMNS = [
    "delivery_date", "sku", "store_id", "qty_delivered", "file_id", "line_no",
]


def first_wins(accepted: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the values of its first line in arrival order.

    ``accepted`` needs ``dropped_at, file_id, line_no`` and ``values``.
    The result has ``key``, ``values``, ``dropped_at``, ``file_id`` and
    ``line_no`` of the winning line.
    """
    first = F.min(F.struct(*ARRIVAL_ORDER, *values)).alias("_first")
    return accepted.groupBy(*key).agg(first).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in [*values, *ARRIVAL_ORDER]]
    )


def accepted_lines(tables: DropTables, target: str) -> DataFrame:
    """Checked lines of ``target`` files that passed every check (copies kept)."""
    return checked_lines(tables, target, accepted_only=True)


def production_winners(tables: DropTables) -> DataFrame:
    """Production table with the winning line's ``dropped_at`` kept."""
    values = ["category", "qty_produced", "qty_defective"]
    return first_wins(accepted_lines(tables, PRODUCTION), ["production_date", "sku"], values)


def production_table(tables: DropTables) -> DataFrame:
    """The production table after loading every production-routed file.

    One row per ``(production_date, sku)``, SKU compared exactly.
    """
    return production_winners(tables).select(*PRODUCTION_TABLE_COLUMNS)


def production_table_raw_key(tables: DropTables) -> DataFrame:
    """The production table keyed on the date text as written, not the parsed date.

    In this literal mode ``3/9/2024`` and ``2024-03-09`` for one SKU are two
    keys, so one day can load twice.
    """
    values = ["production_date", "category", "qty_produced", "qty_defective"]
    return first_wins(accepted_lines(tables, PRODUCTION), ["date_text", "sku"], values).select(
        "date_text", *PRODUCTION_TABLE_COLUMNS
    )


def delivery_table(tables: DropTables) -> DataFrame:
    """The delivery table: every accepted line, repeats of content kept.

    Only copies of the same ``(file_id, line_no)`` collapse; the same lines
    dropped again as a new file load again.
    """
    lines = distinct_lines(accepted_lines(tables, DELIVERY), line_numbers(tables))
    return lines.select(*DELIVERY_TABLE_COLUMNS)


def delivery_table_dedup(tables: DropTables) -> DataFrame:
    """Deduplicating delivery load: first accepted line per (date, SKU, store)."""
    return first_wins(
        accepted_lines(tables, DELIVERY), ["delivery_date", "sku", "store_id"], ["qty_delivered"]
    ).select(*DELIVERY_TABLE_COLUMNS)


def _line_counts(tables: DropTables, target: str) -> DataFrame:
    lines = distinct_lines(checked_lines(tables, target), line_numbers(tables))
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def load_ledger(tables: DropTables) -> DataFrame:
    """Per loaded file: lines read, inserted, skipped as duplicates, rejected.

    Header-only files appear with zeros. A production line is inserted when
    it wins its key; other accepted production lines are duplicates. Every
    accepted delivery line is inserted.
    """
    tables = with_dates(tables)
    files = routed_files(tables.files).filter(F.col("target").isin(PRODUCTION, DELIVERY))
    counts = _line_counts(tables, PRODUCTION).unionByName(_line_counts(tables, DELIVERY))
    wins = production_table(tables).groupBy("file_id").agg(F.count(F.lit(1)).alias("_wins"))
    zero = F.lit(0).cast("bigint")
    joined = files.join(counts, "file_id", "left").join(wins, "file_id", "left")
    inserted = F.when(F.col("target") == PRODUCTION, F.coalesce("_wins", zero)).otherwise(
        F.coalesce("accepted", zero)
    )
    return joined.select(
        "file_id",
        "file_name",
        "target",
        F.coalesce("lines_read", zero).alias("lines_read"),
        inserted.alias("inserted"),
        (F.coalesce("accepted", zero) - inserted).alias("duplicate"),
        F.coalesce("rejected", zero).alias("rejected"),
    )


def rejected_lines(tables: DropTables) -> DataFrame:
    """Quarantined lines of both targets: ``target, file_id, line_no, dropped_at, reason``."""

    def side(target: str) -> DataFrame:
        return (
            distinct_lines(checked_lines(tables, target), line_numbers(tables))
            .filter(F.col("reason").isNotNull())
            .select(F.lit(target).alias("target"), "file_id", "line_no", "dropped_at", "reason")
        )

    return side(PRODUCTION).unionByName(side(DELIVERY))


def reject_summary(tables: DropTables) -> DataFrame:
    """Rejected lines by target and reason, with file counts and drop-time span."""
    return (
        rejected_lines(tables)
        .groupBy("target", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("file_id").alias("files"),
            F.min("dropped_at").alias("first_dropped_at"),
            F.max("dropped_at").alias("last_dropped_at"),
        )
    )


__all__ = [
    "ARRIVAL_ORDER",
    "DELIVERY_TABLE_COLUMNS",
    "PRODUCTION_TABLE_COLUMNS",
    "REJECT_REASONS",
    "VALUE_COLUMNS",
    "delivery_table",
    "delivery_table_dedup",
    "first_wins",
    "load_ledger",
    "production_table",
    "production_table_raw_key",
    "reject_summary",
    "rejected_lines",
]
