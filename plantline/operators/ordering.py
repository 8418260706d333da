"""Global order positions and running maxima without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. These
helpers instead sort with a range-partitioned shuffle, number rows inside
each partition, and add the row counts of the earlier partitions, which is
one small number per partition. The sorted rows are stored first: a sort that
Spark ran once for the counts and once for the rows could cut its partitions
differently, and rows would be lost or numbered twice. Running maxima work the same way over
fixed-size blocks of positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    ``order`` should identify rows uniquely; tied rows get distinct
    positions in an unspecified order. The sort is a range-partitioned
    shuffle, so no task holds more than its range of the data.
    """
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = materialize(tagged, "ordered")
    tagged = tagged.withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    # One row per partition: the number of rows before it.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_row_id", "_part", "_offset")
    )


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``with_position`` as an ``int`` rank column."""
    return with_position(df, order, name).withColumn(name, F.col(name).cast("int"))


def with_ranks(
    df: DataFrame, key: list[str], ranks: dict[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add one ``int`` rank column per entry of ``ranks`` (name to the value it sorts by).

    Values ascend, nulls come last and ties go by ``key``, which must identify
    rows. Ranks start anew in each group of ``within``, columns of the key.
    ``df`` is stored once, and one sort of (order, value, key) rows gives all ranks.
    """
    df = materialize(df, "unranked")
    # Each order has a value column of its own, null in the rows of the others.
    values = {f"_value{n}": F.when(F.col("_order") == n, v) for n, v in enumerate(ranks.values())}
    orders = F.explode(F.array(*map(F.lit, range(len(ranks)))))
    entries = df.withColumn("_order", orders).withColumns(values).select(*key, "_order", *values)
    placed = with_group_position(
        entries, [*within, "_order"], [*map(F.asc_nulls_last, values), *map(F.asc, key)], "_place"
    )
    columns = [
        F.max(F.when(F.col("_order") == n, F.col("_place"))).cast("int").alias(name)
        for n, name in enumerate(ranks)
    ]
    return df.join(placed.groupBy(*key).agg(*columns), key)


def with_prior_max(
    df: DataFrame,
    order: list[Column],
    value: str,
    name: str,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows strictly before each row.

    Rows are numbered in ``order`` and cut into blocks of ``block_rows``.
    Inside a block a window gives the running maximum; the maxima of earlier
    blocks come from a table with one row per block.
    """
    positioned = with_position(df, order, "_pos").withColumn(
        "_block", F.floor((F.col("_pos") - 1) / F.lit(block_rows))
    )
    in_block = F.max(value).over(
        Window.partitionBy("_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max = positioned.groupBy("_block").agg(F.max(value).alias("_bmax"))
    before_block = block_max.select(
        "_block",
        F.max("_bmax")
        .over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    return (
        positioned.withColumn("_in_block", in_block)
        .join(before_block, "_block", "left")
        .withColumn(name, F.greatest("_in_block", "_before"))
        .drop("_pos", "_block", "_in_block", "_before")
    )


def with_group_position(
    df: DataFrame, group: list[str], order: list[Column], name: str = "position"
) -> DataFrame:
    """Add ``name``: the 1-based place of each row within its ``group`` in ``order``.

    Rows are numbered over the whole input sorted by group then order, and
    each group's first number is subtracted. A group much larger than the
    rest is spread over the range partitions like any other rows instead of
    being processed by one window task.
    """
    positioned = with_position(df, [*[F.asc(g) for g in group], *order], "_gpos")
    starts = positioned.groupBy(*group).agg(F.min("_gpos").alias("_gstart"))
    return (
        positioned.join(starts, group)
        .withColumn(name, F.col("_gpos") - F.col("_gstart") + F.lit(1))
        .drop("_gpos", "_gstart")
    )
