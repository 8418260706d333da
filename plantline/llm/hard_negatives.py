"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Vectors are sorted along a Hilbert curve and stored in blocks, one Parquet row
each, with the least and greatest value of every dimension beside them (the
block's zone map). Interval arithmetic on a zone map bounds every inner product
that an anchor can have in the block, so a search for scores within a window
compares only blocks that can hold some. Each search first looks into the one
block that promises most; what it finds there narrows the window for the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.hilbert import CurveScale
from plantline.llm.kd_search import _matrix
from plantline.llm.tables import Scratch

#: Vectors that the cells of the curve are fitted on, at most.
SAMPLE_VECTORS = 20_000
BLOCK_ROWS = 2_048
#: Zone maps, and anchors, that meet in one task.
GROUP_ZONES, GROUP_ANCHORS = 2_048, 1_024

_BLOCK_SCHEMA = (
    "block bigint, width int, low array<double>, high array<double>, least_label bigint, "
    "most_label bigint, ids array<bigint>, labels array<bigint>, vectors binary"
)
_BLOCK = pa.schema(
    [("block", pa.int64()), ("width", pa.int32())]
    + [(name, pa.list_(pa.float64())) for name in ("low", "high")]
    + [(name, pa.int64()) for name in ("least_label", "most_label")]
    + [(name, pa.list_(pa.int64())) for name in ("ids", "labels")]
    + [("vectors", pa.binary())]
)
_ZONE = ["block", "width", "low", "high", "least_label", "most_label"]
_BLOCK_BITS = 33


def _sample_scales(rows: DataFrame) -> dict[int, CurveScale]:
    """How to cut the dimensions, for each length of vector in a bounded sample."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS)
    by_width: dict[int, list] = {}
    for vector in sample.select("vector").toArrow()["vector"]:
        by_width.setdefault(len(vector), []).append(vector.values.to_numpy())
    return {width: CurveScale(np.array(vectors)) for width, vectors in by_width.items()}


def _placer(scales: dict[int, CurveScale]):
    """Adds each vector's ``place`` on the curve; lengths that the sample lacks stay at 0."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            places = np.zeros(len(widths), "int64")
            for width in np.unique(widths):
                if scale := scales.get(int(width)):
                    rows = np.flatnonzero(widths == width)
                    places[rows] = scale.places(_matrix(pa.chunked_array([batch["vector"].take(rows)])))
            yield batch.append_column("place", pa.array(places))

    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts a task's sorted rows into blocks of vectors of one length."""
    number = TaskContext.get().partitionId() << _BLOCK_BITS
    held: pa.Table | None = None

    def close(rows: pa.Table) -> pa.RecordBatch:
        vectors, labels = _matrix(rows["vector"]), rows["label"].to_numpy()
        row = (
            number, vectors.shape[1], vectors.min(axis=0), vectors.max(axis=0), labels.min(),
            labels.max(), rows["id"].to_numpy(), labels, vectors.tobytes(),
        )
        return pa.record_batch([pa.array([x], f.type) for x, f in zip(row, _BLOCK)], schema=_BLOCK)

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        while len(held):
            widths = held["width"].to_numpy()
            same = int(np.searchsorted(widths, widths[0], side="right"))
            if same == len(held) < BLOCK_ROWS:
                break
            cut = min(same, BLOCK_ROWS)
            yield close(held.slice(0, cut))
            held, number = held.slice(cut), number + 1
    if held is not None and len(held):
        yield close(held)


def write_blocks(rows: DataFrame, path: str) -> None:
    """Store ``id, label bigint, vector array<double>`` as blocks with zone maps."""
    wide = rows.select("id", "label", "vector", F.size("vector").alias("width"))
    schema = "id bigint, label bigint, vector array<double>, width int, place bigint"
    order = ["width", "place", "id"]
    placed = wide.mapInArrow(_placer(_sample_scales(rows)), schema)
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_blocks, _BLOCK_SCHEMA).write.parquet(path)


def _windows(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, least and greatest score of every window of every anchor, in order."""
    windows = asked["windows"].combine_chunks()
    owner = np.repeat(np.arange(len(asked)), windows.value_lengths().to_numpy())
    values = windows.flatten()
    return owner, values.field("least").to_numpy(), values.field("most").to_numpy()


def _chooser(same_label: bool, only_best: bool):
    """Pairs anchors with the blocks whose bounds meet one of their windows."""

    def choose(zones: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.array([], "int64")] * 2 + [np.array([], "float64")]
        if len(zones) and len(asked):
            vectors, low, high = _matrix(asked["vector"]), _matrix(zones["low"]), _matrix(zones["high"])
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            # Sums may be rounded in another way than the scores themselves.
            slack = 1e-9 * (np.abs(vectors) @ np.maximum(np.abs(low), np.abs(high)).T)
            top = up @ high.T + down @ low.T + slack
            bottom = up @ low.T + down @ high.T - slack
            label = asked["label"].to_numpy()[:, None]
            least, most = zones["least_label"].to_numpy(), zones["most_label"].to_numpy()
            fits = (least <= label) & (label <= most) if same_label else (least != label) | (most != label)
            owner, low_score, high_score = _windows(asked)
            first, count = np.unique(owner, return_index=True, return_counts=True)[1:]
            meets = np.zeros(top.shape, bool)
            for n in range(count.max(initial=0)):
                rows = np.flatnonzero(count > n)
                at = first[rows] + n
                meets[rows] |= (top[rows] >= low_score[at, None]) & (bottom[rows] <= high_score[at, None])
            blocks = zones["block"].to_numpy()
            meets &= fits & (asked["seen"].to_numpy()[:, None] != blocks)
            if only_best:
                best = np.where(meets, top, -np.inf).argmax(axis=1)
                rows = np.flatnonzero(meets[np.arange(len(best)), best])
                columns = best[rows]
            else:
                rows, columns = np.nonzero(meets)
            found = [asked["id"].to_numpy()[rows], blocks[columns], top[rows, columns]]
        return pa.table(dict(zip(["id", "block", "bound"], found)))

    return choose


def _searcher(k: int, same_label: bool, anchors_at_once: int = 256):
    """The k best rows of a block in every window of the anchors that chose it."""

    def search(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, float]] = []
        if len(blocks) and len(asked):
            ids = blocks["ids"][0].values.to_numpy()
            labels = blocks["labels"][0].values.to_numpy()
            vectors = np.frombuffer(blocks["vectors"][0].as_buffer(), "f8").reshape(len(ids), -1)
            anchors, own = asked["id"].to_numpy(), asked["label"].to_numpy()
            queries = _matrix(asked["vector"])
            owner, least, most = _windows(asked)
            first = np.searchsorted(owner, np.arange(len(anchors)))
            for at in range(0, len(anchors), anchors_at_once):
                scores = queries[at : at + anchors_at_once] @ vectors.T
                for window in np.flatnonzero((owner >= at) & (owner < at + len(scores))):
                    row = owner[window]
                    score = scores[row - at]
                    usable = (labels == own[row]) == same_label
                    usable &= (score >= least[window]) & (score <= most[window]) & (ids != anchors[row])
                    near = np.flatnonzero(usable)
                    for i in near[np.lexsort((ids[near], -score[near]))[:k]]:
                        out.append((anchors[row], window - first[row], ids[i], score[i]))
        columns = list(zip(*out)) if out else [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        names = ["anchor_id", "window", "id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return search


def best_in_windows(
    anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool, scratch: Scratch
) -> DataFrame:
    """``anchor_id, window, rank, id, score``: the k best rows in every window of every anchor.

    ``anchors`` has ``id, label, vector`` and ``windows``, an array of
    ``least, most`` scores, both included. Rows are those of the anchor's own
    label, or of the others; ties go to the smaller id.
    """
    group = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(anchors.count() / GROUP_ANCHORS))))
    asked = scratch.store(anchors.withColumn("width", F.size("vector")).withColumn("anchors", group))
    zone_groups = max(1, math.ceil(blocks.count() / GROUP_ZONES))
    zones = blocks.select(*_ZONE, F.pmod(F.xxhash64("block"), F.lit(zone_groups)).alias("zones"))
    # Renamed to themselves, so that Spark tells zone maps and anchors apart.
    groups = asked.select(F.col("width").alias("width"), F.col("anchors").alias("anchors")).distinct()
    zones = zones.join(groups, "width")
    keys = ["width", "anchors", "zones"]

    def choose(wanted: DataFrame, only_best: bool) -> DataFrame:
        everywhere = wanted.withColumn("zones", F.explode(F.sequence(F.lit(0), F.lit(zone_groups - 1))))
        everywhere = everywhere.withColumn("zones", F.col("zones").cast("bigint"))
        return (
            zones.groupBy(*keys)
            .cogroup(everywhere.groupBy(*keys))
            .applyInArrow(_chooser(same_label, only_best), "id bigint, block bigint, bound double")
        )

    def search(wanted: DataFrame, chosen: DataFrame) -> DataFrame:
        # An anchor group brings its own copy of a block, so no task gets all anchors of one.
        pairs = scratch.store(wanted.join(chosen.select("id", "block"), "id"))
        hosts = blocks.select("block", "ids", "labels", "vectors").join(
            pairs.select(F.col("block").alias("block"), F.col("anchors").alias("anchors")).distinct(), "block"
        )
        return (
            hosts.groupBy("block", "anchors")
            .cogroup(pairs.groupBy("block", "anchors"))
            .applyInArrow(_searcher(k, same_label), "anchor_id bigint, window int, id bigint, score double")
        )

    place = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")

    def best(found: DataFrame) -> DataFrame:
        # Spark keeps the k first of every task before it shuffles them.
        return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)

    fresh = asked.withColumn("seen", F.lit(-1).cast("bigint"))
    promising = choose(fresh, True).groupBy("id").agg(
        F.max_by("block", F.struct("bound", "block")).alias("block")
    )
    promising = scratch.store(promising)
    first = scratch.store(best(search(fresh, promising)))
    # A window with k rows already needs no lower score than its kth.
    kth = first.filter(F.col("rank") == k).groupBy(F.col("anchor_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("kth")
    )

    def narrowed(window: Column, at: Column) -> Column:
        return F.struct(F.greatest(window["least"], F.get(F.col("floors"), at)).alias("least"), window["most"].alias("most"))

    none = F.lit(float("-inf"))
    floors = F.transform("windows", lambda w, at: F.coalesce(F.element_at("kth", at), none))
    rest = (
        asked.join(promising.select("id", F.col("block").alias("seen")), "id")
        .join(kth, "id", "left")
        .withColumn("floors", F.coalesce(floors, F.transform("windows", lambda w: none)))
        .withColumn("windows", F.transform("windows", narrowed))
        .drop("kth", "floors")
    )
    rest = scratch.store(rest)
    found = first.drop("rank").unionByName(search(rest, choose(rest, False)))
    return best(found)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id bigint, label bigint, vector array<double>`` with finite
    components; ``is_anchor`` tells the anchors among them. An anchor's positives
    are the rows of its label with the highest inner products. For each, the best
    rows of other labels are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's. Ties go to the smaller id.

    Vectors of different lengths never meet. Rows without id, label or vector
    take no part; of rows that repeat an id, the one with the smallest label and
    vector does. Anchors alone in their label have no positives and no rows.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    whole = vectors.filter("id is not null and label is not null and size(vector) > 0")
    one = whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = scratch.store(one.select("id", "row.*"))
    path = f"{scratch.root}/blocks"
    write_blocks(rows, path)
    blocks = vectors.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(path)

    anchors = rows.filter(is_anchor)
    any_score = F.array(F.struct(F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    near = scratch.store(
        best_in_windows(anchors.withColumn("windows", any_score), blocks, positives, True, scratch)
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(ranked.alias("near"))

    def window(x: Column) -> Column:
        return F.struct(
            (x["score"] * least_percent / 100).alias("least"), (x["score"] * most_percent / 100).alias("most")
        )

    asked = scratch.store(anchors.join(near, "id").withColumn("windows", F.transform("near", window)))
    found = best_in_windows(asked.drop("near"), blocks, negatives, False, scratch)
    positive = F.get(F.col("near"), F.col("window"))
    return found.join(asked.select(F.col("id").alias("anchor_id"), "near"), "anchor_id").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
