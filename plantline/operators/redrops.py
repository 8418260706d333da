"""Exports that were dropped again: files whose lines an earlier file already held.

Lines match by their typed values, so another date style, line order or file
name hides nothing. Candidates are found by a 64-bit mark of each line, which is
far shorter than the line; only files that may be dropped again, and those
they may repeat, are then compared by their whole lines.

Comparing every two files that share a line would pair all copies of a
much-repeated export. Files with equal sets of lines are therefore one group,
searched once through its first file, and a file looks for its original only
through the rarer half of its lines: one that holds more than half of them must
hold one of those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.operators.ingest import accepted_lines
from plantline.operators.validate import VALUE_COLUMNS, distinct_lines
from plantline.session import materialize
from plantline.sources.drop_tables import (
    DELIVERY,
    PRODUCTION,
    DropTables,
    line_numbers,
    routed_files,
)


def _typed_lines(tables: DropTables, target: str) -> DataFrame:
    """Accepted lines: ``file_id, target`` and the typed values as ``line``."""
    date, sku, label, quantity, *defective = VALUE_COLUMNS[target]
    values = {
        "date": F.col(date),
        "sku": F.col(sku),
        "label": F.col(label),
        "quantity": F.col(quantity),
        "defective": F.col(defective[0]) if defective else F.lit(None).cast("bigint"),
    }
    line = F.struct(*[value.alias(name) for name, value in values.items()]).alias("line")
    return accepted_lines(tables, target).select("file_id", "line_no", F.lit(target).alias("target"), line)


def _marks(tables: DropTables) -> DataFrame:
    """A ``mark`` for each distinct line of a file, with the number of files ``held_by``."""
    lines = _typed_lines(tables, PRODUCTION).unionByName(_typed_lines(tables, DELIVERY))
    marks = lines.select("file_id", F.xxhash64("target", "line").alias("mark"))
    # One shuffle brings equal marks together for both steps.
    held_by = F.count(F.lit(1)).over(Window.partitionBy("mark"))
    return marks.repartition("mark").distinct().withColumn("held_by", held_by)


def _file_lines(tables: DropTables, files: DataFrame) -> DataFrame:
    """Distinct lines of ``files`` with the number of their ``copies``."""
    some = DropTables(
        tables.files.join(files, "file_id", "left_semi"), tables.production_log, tables.delivery_log
    )
    lines = _typed_lines(some, PRODUCTION).unionByName(_typed_lines(some, DELIVERY))
    once = distinct_lines(lines, line_numbers(tables))
    return once.groupBy("file_id", "target", "line").agg(F.count(F.lit(1)).alias("copies"))


def _first_of_equal_files(tables: DropTables, marks: DataFrame) -> DataFrame:
    """Every file with its number of lines and the first file that has the same ones."""
    sums = marks.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        # Halves of the marks, as sums of whole ones would overflow.
        F.sum(F.shiftright("mark", 32)).alias("high"),
        F.sum(F.col("mark").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.bit_xor(F.xxhash64("mark")).alias("mixed"),
    )
    files = sums.join(routed_files(tables.files).drop("file_name"), "file_id")
    same = ["target", "lines", "high", "low", "mixed"]
    first = files.groupBy(*same).agg(F.min(F.struct("dropped_at", "file_id")).alias("first"))
    return files.join(first, same).select("file_id", "dropped_at", "target", "lines", "first")


def _candidates(marks: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id, other_id, other_at``: earlier files that may hold most lines of a file."""
    firsts = files.filter("file_id = first.file_id").select("file_id", "dropped_at", "lines")
    held_by = F.count(F.lit(1)).over(Window.partitionBy("mark"))
    shared = marks.filter("held_by > 1").drop("held_by").join(firsts, "file_id")
    shared = materialize(shared.withColumn("held_by", held_by).filter("held_by > 1"), "shared-marks")
    of_file = Window.partitionBy("file_id")
    # Lines that no other file holds are the rarest, so they take the first places.
    own = F.col("lines") - F.count(F.lit(1)).over(of_file)
    place = own + F.row_number().over(of_file.orderBy("held_by", "mark"))
    probes = shared.withColumn("place", place).filter("place <= ceil(lines / 2)")
    earlier = shared.select(F.col("file_id").alias("other_id"), F.col("dropped_at").alias("other_at"), "mark")
    before = F.struct("other_at", "other_id") < F.struct("dropped_at", "file_id")
    return probes.join(earlier, "mark").filter(before).select("file_id", "other_id", "other_at").distinct()


def _shared(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``pairs`` (``file_id, other_id``) with shared lines and the units they hold in the file."""
    other = lines.select(F.col("file_id").alias("other_id"), "line")
    units = F.when(F.col("target") == DELIVERY, F.col("line.quantity") * F.col("copies")).otherwise(0)
    return (
        pairs.join(lines, "file_id")
        .join(other, ["other_id", "line"])
        .groupBy("file_id", "other_id")
        .agg(F.count(F.lit(1)).alias("shared_lines"), F.sum(units).alias("doubled_units"))
    )


def redropped_files(tables: DropTables) -> DataFrame:
    """Files of which more than half the distinct lines stand in one earlier file.

    The original is the earlier file of the same target that shares most
    distinct lines, the earliest among equals. ``doubled_units`` sums what a
    delivery file's matching lines deliver, repeats included; it is 0 for production.
    """
    marks = materialize(_marks(tables), "marks")
    files = materialize(_first_of_equal_files(tables, marks), "files")
    pairs = materialize(_candidates(marks, files), "pairs")
    copies = files.filter("file_id != first.file_id")
    compared = [pairs.select("file_id"), pairs.select("other_id"), copies.select("file_id"), copies.select("first.file_id")]
    compared = materialize(reduce(DataFrame.union, compared).distinct(), "compared")
    lines = materialize(_file_lines(tables, compared), "file-lines")
    best = (
        _shared(pairs.select("file_id", "other_id"), lines)
        .join(pairs, ["file_id", "other_id"])
        .groupBy("file_id")
        .agg(F.min(F.struct(-F.col("shared_lines"), "other_at", "other_id")).alias("best"))
        .select(F.col("file_id").alias("first_id"), F.col("best.other_id"), -F.col("best.col1"))
        .toDF("first_id", "other_id", "most")
    )
    # A later copy's original holds all its lines: one before the first copy, or that copy.
    is_first = F.col("file_id") == F.col("first.file_id")
    original = F.when(is_first | (F.col("most") == F.col("lines")), F.col("other_id")).otherwise(
        F.col("first.file_id")
    )
    found = (
        files.join(best, F.col("first.file_id") == F.col("first_id"), "left")
        .select("file_id", "target", "lines", original.alias("other_id"))
        .filter("other_id is not null")
    )
    return (
        found.join(_shared(found.select("file_id", "other_id"), lines), ["file_id", "other_id"])
        .filter("2 * shared_lines > lines")
        .select(
            "file_id",
            "target",
            F.col("other_id").alias("original_file_id"),
            "lines",
            "shared_lines",
            "doubled_units",
        )
    )
