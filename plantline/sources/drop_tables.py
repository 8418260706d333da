"""The drop folder as three tables, and how its files are routed.

``drop_files`` has one row per file that landed (``file_id``, ``file_name``,
``dropped_at``, ``header``). ``production_log`` and ``delivery_log`` hold the
data lines of those files, already split at commas into text columns, with
fields beyond the expected width kept in ``extra``. Which table a file loads
into depends on its name only, never on which log holds its lines, so a file
is routed first and its lines are then taken from either log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.session import as_lookup

PRODUCTION = "production"
DELIVERY = "delivery"
IGNORED = "ignored"

# Text columns of each log, in file order (the data fields of a line).
PRODUCTION_LOG_FIELDS = ["date", "sku", "category", "qty_produced", "qty_defective"]
DELIVERY_LOG_FIELDS = ["date", "sku", "store_id", "qty_delivered"]

# Number of fields a valid line of each target has.
LINE_WIDTH = {PRODUCTION: len(PRODUCTION_LOG_FIELDS), DELIVERY: len(DELIVERY_LOG_FIELDS)}

DROP_FILES_SCHEMA = "file_id bigint, file_name string, dropped_at timestamp_ntz, header string"
PRODUCTION_LOG_SCHEMA = (
    "file_id bigint, line_no int, date string, sku string, category string, "
    "qty_produced string, qty_defective string, extra string"
)
DELIVERY_LOG_SCHEMA = (
    "file_id bigint, line_no int, date string, sku string, store_id string, "
    "qty_delivered string, extra string"
)


@dataclass(frozen=True)
class DropTables:
    """The three drop-folder tables as DataFrames.

    ``dates`` may hold the dates that first fields name, if they are looked up already.
    """

    files: DataFrame
    production_log: DataFrame
    delivery_log: DataFrame
    dates: DataFrame | None = None


def read_drop_tables(spark: SparkSession, folder: str) -> DropTables:
    """Read ``drop_files``, ``production_log`` and ``delivery_log`` Parquet tables."""
    base = folder.rstrip("/")
    return DropTables(
        files=spark.read.schema(DROP_FILES_SCHEMA).parquet(f"{base}/drop_files.parquet"),
        production_log=spark.read.schema(PRODUCTION_LOG_SCHEMA).parquet(
            f"{base}/production_log.parquet"
        ),
        delivery_log=spark.read.schema(DELIVERY_LOG_SCHEMA).parquet(
            f"{base}/delivery_log.parquet"
        ),
    )


def file_target(name: Column) -> Column:
    """Target table of a dropped file, from its name alone.

    Only top-level ``.csv`` names (any case) load. A name containing
    ``production`` (any case) is production, even if it also says
    ``delivery``; else ``delivery`` makes it delivery. ``deliveries`` does not
    contain ``delivery``. Names are not trimmed.
    """
    lower = F.lower(name)
    loads = ~name.contains("/") & lower.endswith(".csv")
    return (
        F.when(loads & lower.contains(PRODUCTION), F.lit(PRODUCTION))
        .when(loads & lower.contains(DELIVERY), F.lit(DELIVERY))
        .otherwise(F.lit(IGNORED))
    )


def loads_into_table(name: str) -> bool:
    """Whether ``file_target`` sends a file of this name into a table."""
    lower = name.lower()
    return "/" not in name and lower.endswith(".csv") and (PRODUCTION in lower or DELIVERY in lower)


def routed_files(files: DataFrame) -> DataFrame:
    """``file_id, file_name, dropped_at, target`` for every dropped file."""
    return files.select(
        "file_id", "file_name", "dropped_at", file_target(F.col("file_name")).alias("target")
    )


def _no_fields() -> Column:
    return F.array().cast("array<string>")


def _line_fields(log: DataFrame, columns: list[str], more: list[str]) -> DataFrame:
    # Plain concat of conditional one-element arrays keeps the projection in
    # whole-stage code generation (array_compact would run a lambda per row).
    present = [
        F.when(F.col(c).isNotNull(), F.array(F.col(c))).otherwise(_no_fields()) for c in columns
    ]
    extra = F.coalesce(F.split(F.col("extra"), ",", -1), _no_fields())
    return log.select("file_id", "line_no", F.concat(*present, extra).alias("fields"), *more)


def _first_field(log: DataFrame, columns: list[str]) -> DataFrame:
    first = F.coalesce(*[F.col(c) for c in columns], F.get(F.split(F.col("extra"), ",", -1), 0))
    return log.select(first.alias("date"))


def export_lines(tables: DropTables, more: list[str] | None = None) -> DataFrame:
    """Every data line of every file as ``file_id, line_no, fields``.

    A line's fields are its non-NULL text columns in file order, then the
    ``extra`` text split at commas, so a short line has fewer fields and a
    wide line more. ``more`` names further columns of both logs to keep.
    """
    return _line_fields(tables.production_log, PRODUCTION_LOG_FIELDS, more or []).unionByName(
        _line_fields(tables.delivery_log, DELIVERY_LOG_FIELDS, more or [])
    )


def line_numbers(tables: DropTables) -> DataFrame:
    """``file_id, line_no`` of every data line, read without the lines' text."""
    both = [log.select("file_id", "line_no") for log in (tables.production_log, tables.delivery_log)]
    return both[0].unionByName(both[1])


def target_lines(tables: DropTables, target: str) -> DataFrame:
    """Lines of the files routed to ``target``, with the file's arrival time.

    Columns: ``file_id, line_no, fields, dropped_at``. The file side is the
    small one and is sent to the lines, which stay where they are. Lines of other
    files go before their fields are put together.
    """
    files = routed_files(tables.files).filter(F.col("target") == target).select("file_id", "dropped_at")
    files = as_lookup(files)
    logs = [log.join(files, "file_id") for log in (tables.production_log, tables.delivery_log)]
    return export_lines(DropTables(tables.files, *logs), ["dropped_at"])


def date_texts(tables: DropTables) -> DataFrame:
    """The date column of both logs, one row per line, as column ``date``."""
    return tables.production_log.select("date").unionByName(tables.delivery_log.select("date"))


def first_field_texts(tables: DropTables) -> DataFrame:
    """Every line's first field (the one read as its date), as column ``date``.

    This is the ``date`` column except on lines where that column is NULL.
    """
    return _first_field(tables.production_log, PRODUCTION_LOG_FIELDS).unionByName(
        _first_field(tables.delivery_log, DELIVERY_LOG_FIELDS)
    )
