"""Shards of near equal bytes by k-d tree partitioning over document metadata.

The documents are split again and again at a weighted median along their
widest metadata dimension (text size, source, language), until every part
holds one shard's bytes, so documents of a shard resemble each other. Medians
are found by distributed histograms; only a few thousand sums for each level
of the tree reach the driver. Rows with equal texts go to one shard, unless
they are too many for one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.tables import Scratch
from plantline.operators.ordering import with_position

#: Bytes counted for each row beside its text.
ROW_BYTES = 8
DIMENSIONS = ["by_size", "by_source", "by_lang"]
_SCALE_BITS, _TIE_BITS = 28, 32
_BINS = 2_048
#: Part of a shard's bytes that a median may be off by, or that one unit may hold.
_GRAIN = 1 / 200


@dataclass
class Split:
    """A node of the tree: rows below ``at`` along ``dimension`` go to ``low``."""

    shards: range
    dimension: str = ""
    at: int = 0
    low: Split | None = None
    high: Split | None = None

    def leaves(self) -> list[Split]:
        return [self] if self.low is None else self.low.leaves() + self.high.leaves()

    def first_shard(self) -> Column:
        """The first shard of the leaf that a row falls in."""
        if self.low is None:
            return F.lit(self.shards[0])
        below = F.col(self.dimension) < F.lit(self.at)
        return F.when(below, self.low.first_shard()).otherwise(self.high.first_shard())


def _place_whole(heavy: list, shards: int, room: list[float]) -> dict[int, int]:
    """Groups that fit a shard whole, largest first, each where most room is left."""
    placed = {}
    for row in heavy:
        best = max(range(shards), key=room.__getitem__)
        if row["bytes"] <= room[best]:
            placed[row["group"]] = best
            room[best] -= row["bytes"]
    return placed


def _grow(units: DataFrame, room: list[float], grain: float) -> Split:
    """The tree that gives every shard as many bytes of ``units`` as it has room for."""
    root = Split(range(len(room)))
    while open_ := [leaf for leaf in root.leaves() if len(leaf.shards) > 1]:
        placed = units.withColumn("node", root.first_shard())
        ends = placed.groupBy("node").agg(
            F.sum("bytes").alias("bytes"),
            *[f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("min", F.min), ("max", F.max))],
        )
        known = {r["node"]: r for r in ends.collect()}
        search = {}
        for leaf in open_:
            half = len(leaf.shards) // 2
            leaf.low, leaf.high = Split(leaf.shards[:half]), Split(leaf.shards[half:])
            leaf.dimension = DIMENSIONS[0]
            if row := known.get(leaf.shards[0]):
                low, high = ({d: row[f"{n}_{d}"] for d in DIMENSIONS} for n in ("min", "max"))
                leaf.dimension = d = max(DIMENSIONS, key=lambda d: high[d] - low[d])
                part = sum(room[s] for s in leaf.low.shards) / max(
                    sum(room[s] for s in leaf.shards), 1e-9
                )
                search[leaf.shards[0]] = [leaf, low[d], high[d] + 1, part * row["bytes"]]
        while search:
            # One histogram for all nodes: bytes in equal steps between each node's bounds.
            of_node = F.lit(None).cast("struct<key:bigint,low:bigint,step:bigint,high:bigint>")
            for node, (leaf, low, high, _) in search.items():
                step = -(-(high - low) // _BINS)
                bounds = [F.col(leaf.dimension), *(F.lit(x).cast("bigint") for x in (low, step, high))]
                named = [c.alias(n) for c, n in zip(bounds, ("key", "low", "step", "high"))]
                of_node = F.when(F.col("node") == node, F.struct(*named)).otherwise(of_node)
            inside = placed.select("node", "bytes", of_node.alias("x")).filter(
                "x.key >= x.low and x.key < x.high"
            )
            bins = inside.groupBy("node", F.expr("(x.key - x.low) div x.step").alias("bin")).agg(
                F.sum("bytes").alias("bytes"), F.count("*").alias("units")
            )
            sums: dict[int, dict[int, tuple[int, int]]] = {}
            for r in bins.collect():
                sums.setdefault(r["node"], {})[r["bin"]] = (r["bytes"], r["units"])
            for node, (leaf, low, high, wanted) in list(search.items()):
                step = -(-(high - low) // _BINS)
                at, before = low, 0
                for bin_, (weight, held) in sorted(sums[node].items()):
                    at = low + bin_ * step
                    if before + weight >= wanted:
                        break
                    before += weight
                over = before + weight - wanted
                if min(abs(over), wanted - before) <= grain or held == 1 or step == 1:
                    leaf.at = at + step if abs(over) <= wanted - before else at
                    del search[node]
                else:
                    search[node] = [leaf, at, at + step, wanted - before]
    return root


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for every row of ``id, text, source, lang``.

    ``size`` is the text's bytes in UTF-8 plus 8, ``text_crc32`` its unsigned
    CRC-32; null texts count as empty. ``shard`` runs from 0 to ``shards`` - 1
    and all have nearly the same bytes. ``slot`` numbers a shard's rows from 0
    without gaps. Null metadata sorts first.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.store(
        docs.select(
            "id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text, F.crc32(text)).alias("group"),
            "source",
            "lang",
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaf = total / shards
    grain = max(leaf * _GRAIN, 1)
    # Groups above the grain number at most shards / _GRAIN.
    heavy = (
        rows.groupBy("group")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .filter((F.col("bytes") > grain) & (F.col("rows") > 1))
        .orderBy(F.desc("bytes"), "group")
        .collect()
    )
    room = [leaf] * shards
    whole = _place_whole(heavy, shards, room)
    known = docs.sparkSession.createDataFrame(
        [
            (r["group"], whole.get(r["group"]), math.ceil(r["bytes"] / grain))
            for r in heavy
        ],
        "group bigint, whole int, parts int",
    )
    # A group too large for a shard is split into parts, which are placed like texts.
    dealt = rows.join(F.broadcast(known), "group", "left").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    )
    loose = dealt.filter("whole is null")
    for name in ("source", "lang"):
        loose = _with_place(loose, rows, name, scratch)
    units = (
        loose.groupBy("group", "part")
        .agg(
            F.sum("size").alias("bytes"),
            F.max("size").alias("by_size"),
            F.min("source_place").alias("by_source"),
            F.min("lang_place").alias("by_lang"),
        )
    )
    units = scratch.store(_scaled(scratch.store(units)))
    tree = _grow(units, room, grain / 8)
    found = units.select("group", "part", tree.first_shard().alias("leaf"))
    placed = dealt.join(found, ["group", "part"], "left").select(
        "id", "size", "text_crc32", F.coalesce("whole", "leaf").cast("int").alias("shard")
    )
    return _with_slots(scratch.store(placed))


def _with_place(loose: DataFrame, rows: DataFrame, name: str, scratch: Scratch) -> DataFrame:
    """Add the place of the text ``name`` among its distinct values in ``rows``; null is 0."""
    values = rows.filter(F.col(name).isNotNull()).select(name).distinct()
    # Stored, so that the join knows how small the table is.
    places = scratch.store(with_position(values, [F.col(name)], f"{name}_place"))
    return loose.join(places, name, "left").fillna(0, [f"{name}_place"])


def _scaled(units: DataFrame) -> DataFrame:
    """Dimensions on one scale, with a hash behind each value to break ties."""
    ends = units.agg(*[f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("min", F.min), ("max", F.max))])
    ends = ends.first()
    tie = F.pmod(F.xxhash64("group", "part"), F.lit(1 << _TIE_BITS))
    columns = []
    for d in DIMENSIONS:
        low, high = ends[f"min_{d}"] or 0, ends[f"max_{d}"] or 0
        place = (F.col(d) - F.lit(low)) / F.lit(float(max(high - low, 1)))
        scaled = F.floor(place * F.lit((1 << _SCALE_BITS) - 1)).cast("bigint")
        columns.append((F.shiftleft(scaled, _TIE_BITS) + tie).alias(d))
    return units.select("group", "part", "bytes", *columns)


def _with_slots(rows: DataFrame, rows_at_once: int = 100_000) -> DataFrame:
    """Number each shard's rows, in runs of bounded size that are counted first."""
    runs = max(1, math.ceil(rows.count() / rows_at_once))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(runs)))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = before.select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32"))
    return rows.withColumn("place", place).join(before, ["shard", "run"]).select(
        "id", "size", "text_crc32", "shard", (F.col("n") + F.col("place") - 1).alias("slot")
    )
