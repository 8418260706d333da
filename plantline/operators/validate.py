"""Line validation: split export lines into typed rows and rejects with one reason.

Fields bind by position; the file's header is ignored. A line is checked
in this order and the first failing check names its reason:

``wrong_width``   the line does not have exactly the target's field count
``missing_field`` a field is empty or a missing-value token
``bad_date``      the date field names no real day in an accepted style
``bad_quantity``  a quantity is not a whole number

Accepted lines keep text fields exactly as written. Rejected lines carry
NULL in every value column.
"""

from __future__ import annotations

import operator
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions.dates import date_lookup, with_parsed_date
from plantline.functions.fields import is_missing, parse_quantity
from plantline.session import as_lookup, materialize
from plantline.sources.drop_tables import (
    DELIVERY,
    LINE_WIDTH,
    PRODUCTION,
    DropTables,
    first_field_texts,
    line_numbers,
    target_lines,
)

WRONG_WIDTH = "wrong_width"
MISSING_FIELD = "missing_field"
BAD_DATE = "bad_date"
BAD_QUANTITY = "bad_quantity"
REJECT_REASONS = [WRONG_WIDTH, MISSING_FIELD, BAD_DATE, BAD_QUANTITY]

# Output column names of the typed fields, by target, in file order.
VALUE_COLUMNS = {
    PRODUCTION: ["production_date", "sku", "category", "qty_produced", "qty_defective"],
    DELIVERY: ["delivery_date", "sku", "store_id", "qty_delivered"],
}
QUANTITY_POSITIONS = {PRODUCTION: [3, 4], DELIVERY: [3]}


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def check_lines(
    lines: DataFrame, target: str, dates: DataFrame, accepted_only: bool = False
) -> DataFrame:
    """Validate ``file_id, line_no, fields, ...`` lines for ``target``.

    ``dates`` maps date texts to dates (``date_lookup``). Returns the
    input's other columns plus ``date_text`` (the raw first field),
    ``reason`` and the typed value columns. ``accepted_only`` leaves out
    rejected lines; each other line is then checked once, not again for its values.
    """
    width = LINE_WIDTH[target]
    names = VALUE_COLUMNS[target]
    qty_pos = QUANTITY_POSITIONS[target]
    parsed = with_parsed_date(lines.withColumn("date_text", _field(0)), "date_text", "_date", dates)
    # Each step reads the columns of the one before, so a text is matched once
    # however many columns depend on it.
    quantities = {f"_{names[i]}": parse_quantity(_field(i)) for i in qty_pos}
    missing = reduce(operator.or_, [is_missing(_field(i)) for i in range(width)])
    parsed = parsed.withColumns(quantities)
    reason = (
        F.when(F.size("fields") != width, F.lit(WRONG_WIDTH))
        # The width is known to be right here, so each position is tested directly.
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.col("_date").isNull(), F.lit(BAD_DATE))
        .when(reduce(operator.or_, [F.col(q).isNull() for q in quantities]), F.lit(BAD_QUANTITY))
    )
    values = [F.col("_date"), *[F.col(f"_{n}") if i in qty_pos else _field(i) for i, n in enumerate(names) if i]]
    keep = [c for c in lines.columns if c != "fields"]
    if accepted_only:
        return parsed.filter(reason.isNull()).select(
            *keep,
            "date_text",
            F.lit(None).cast("string").alias("reason"),
            *[v.alias(n) for v, n in zip(values, names)],
        )
    return parsed.withColumn("reason", reason).select(
        *keep,
        "date_text",
        "reason",
        *[F.when(F.col("reason").isNull(), v).alias(n) for v, n in zip(values, names)],
    )


def files_with_copies(numbers: DataFrame) -> DataFrame:
    """``file_id`` of the files that hold a line number more than once.

    ``numbers`` has ``file_id, line_no``. 64 neighbouring numbers are one group, each
    number a bit of one value, so only small sums leave the tasks that read the lines.
    """
    seen = F.coalesce(F.bit_count(F.bit_or(F.expr("shiftleft(1L, line_no & 63)"))), F.lit(0))
    blocks = numbers.groupBy("file_id", F.shiftright("line_no", 6)).agg(
        F.count(F.lit(1)).alias("lines"), seen.alias("seen")
    )
    return blocks.filter("lines > seen").select("file_id").distinct()


def distinct_lines(lines: DataFrame, numbers: DataFrame, under: str | None = None) -> DataFrame:
    """One row per ``(file_id, line_no)``: repeated copies of a line count once.

    ``numbers`` has ``file_id, line_no`` of at least these lines. Few files hold copies,
    so only the lines of such files are shuffled and compared; the others stay where
    they are. Copies of a line are equal in every column. The list of such files is
    stored in the folder ``under``.
    """
    copied = materialize(files_with_copies(numbers), "copied", under)
    if copied.isEmpty():
        return lines
    copied = as_lookup(copied)
    compared = lines.join(copied, "file_id", "left_semi").distinct()
    return lines.join(copied, "file_id", "left_anti").unionByName(compared)


def stored_dates(tables: DropTables, under: str | None = None) -> DataFrame:
    """The date of every first field that names one, stored and sent to the lines.

    There are few such texts however many lines there are: some styles of each day.
    """
    dates = materialize(date_lookup(first_field_texts(tables), "date"), "dates", under)
    return as_lookup(dates.filter(F.col("parsed").isNotNull()))


def with_dates(tables: DropTables) -> DropTables:
    """``tables`` with the dates of their lines looked up, for jobs that check lines more than once."""
    return replace(tables, dates=stored_dates(tables))


def checked_lines(tables: DropTables, target: str, accepted_only: bool = False) -> DataFrame:
    """All lines of ``target``-routed files, checked, copies kept.

    Columns: ``file_id, line_no, dropped_at, date_text, reason`` and the
    value columns. Keeping copies avoids a shuffle where the consumer is
    indifferent to them (first-wins keys).
    """
    dates = stored_dates(tables) if tables.dates is None else tables.dates
    return check_lines(target_lines(tables, target), target, dates, accepted_only)


def validate_production_lines(tables: DropTables) -> DataFrame:
    """One checked row per data line of production-routed files."""
    cols = ["file_id", "line_no", "reason", *VALUE_COLUMNS[PRODUCTION]]
    return distinct_lines(checked_lines(tables, PRODUCTION), line_numbers(tables)).select(*cols)


def validate_delivery_lines(tables: DropTables) -> DataFrame:
    """One checked row per data line of delivery-routed files."""
    cols = ["file_id", "line_no", "reason", *VALUE_COLUMNS[DELIVERY]]
    return distinct_lines(checked_lines(tables, DELIVERY), line_numbers(tables)).select(*cols)
