"""Near-duplicate vectors by cosine, compared within spherical k-means cells.

Cell centres are fitted on a bounded sample; every vector is then assigned
to its closest centre. Cells are cut into blocks of bounded size, and blocks
are compared by matrix products. A vector also visits another cell's blocks
when it lies so close to the border between the two cells that a partner
could be on the other side, so no link is lost to the borders.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.llm.components import connected_components
from plantline.llm.kd_search import _matrix
from plantline.llm.tables import Scratch, with_usable_vectors

#: Vectors that the centres are fitted on, at most.
SAMPLE_VECTORS = 20_000
#: Centres, at most; they are sent to every task.
MAX_CELLS = 1_024
#: Products within this of the threshold are computed again in double precision.
SINGLE_PRECISION_ERROR = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means over unit vectors; starts from the sample's first rows."""
    centres = np.unique(sample[:cells], axis=0)
    for _ in range(rounds):
        cell = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def _assigner(centres: dict[int, np.ndarray], threshold: float):
    """Adds ``cell`` and ``visits``: the lower-numbered cells that may hold a partner.

    ``centres`` has those of each length of vector; their cells are numbered through.
    """
    firsts = dict(zip(centres, np.cumsum([0, *map(len, centres.values())])))
    # A partner's angle is at most acos(threshold), so a border further than its
    # sine from a vector has no partner of that vector beyond it.
    sine = math.sqrt(max(0.0, 1 - threshold**2))
    reach = {
        width: sine * np.linalg.norm(c[:, None, :] - c[None, :, :], axis=2) + 1e-9
        for width, c in centres.items()
    }

    def assign(batches):
        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            cells, visits = np.zeros(len(widths), "int32"), np.empty(len(widths), object)
            for width in map(int, np.unique(widths)):
                rows, own = np.flatnonzero(widths == width), centres[width]
                near = _unit(_matrix(pa.chunked_array([batch["vector"].take(rows)]))) @ own.T
                cell = near.argmax(axis=1)
                gap = near[np.arange(len(cell)), cell][:, None] - near
                close = (gap <= reach[width][cell]) & (np.arange(len(own)) < cell[:, None])
                cells[rows] = firsts[width] + cell
                for row, other in zip(rows, close):
                    visits[row] = firsts[width] + np.flatnonzero(other)
            batch = batch.append_column("cell", pa.array(cells))
            yield batch.append_column("visits", pa.array(list(visits), pa.list_(pa.int32())))

    return assign


def _linker(threshold: float, rows_at_once: int = 1_024):
    """Compares the visitors of a block with its own rows.

    Returns for each linked row how many vectors it gained, and one link
    to the smallest id of the part that the two sets form here.
    """

    def link(home: pa.Table, visitors: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(home) and len(visitors):
            ids, other = home["id"].to_numpy(), visitors["id"].to_numpy()
            weight, other_weight = home["copies"].to_numpy(), visitors["copies"].to_numpy()
            exact, other_exact = _unit(_matrix(home["vector"])), _unit(_matrix(visitors["vector"]))
            quick, other_quick = exact.astype("float32"), other_exact.astype("float32")
            same = bool(home["block"][0].as_py() == visitors["visited"][0].as_py()) and bool(
                visitors["block"][0].as_py() == home["block"][0].as_py()
            )
            gained, part = np.zeros(len(ids), "int64"), ids.copy()
            pieces = []
            for at in range(0, len(other), rows_at_once):
                piece = slice(at, at + rows_at_once)
                score = other_quick[piece] @ quick.T
                linked = score >= threshold - SINGLE_PRECISION_ERROR
                i, j = np.nonzero(linked & (score < threshold + SINGLE_PRECISION_ERROR))
                if len(i):
                    again = np.einsum("nd,nd->n", other_exact[piece][i], exact[j])
                    linked[i, j] = again >= threshold
                linked &= other[piece][:, None] != ids[None, :]
                rows, cols = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if len(rows):
                    pieces.append((other[piece][rows], cols, linked[np.ix_(rows, cols)]))
                    out.append((other[piece][rows], linked[rows] @ weight))
                    if not same:
                        gained += other_weight[piece] @ linked
            # Smallest id within each connected part of the two sets.
            labels = [x[0].copy() for x in pieces]
            changed = bool(pieces)
            most = np.iinfo("int64").max
            while changed:
                changed = False
                for n, (_, cols, linked) in enumerate(pieces):
                    low = np.minimum(labels[n], np.where(linked, part[cols], most).min(axis=1))
                    back = np.minimum(part[cols], np.where(linked, low[:, None], most).min(axis=0))
                    changed |= bool((low < labels[n]).any() or (back < part[cols]).any())
                    labels[n], part[cols] = low, back
            out = [(a, b, label) for (a, b), label in zip(out, labels)]
            moved = np.flatnonzero((gained > 0) | (part != ids))
            out.append((ids[moved], gained[moved], part[moved]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.array([], "int64")] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["id", "links", "part"])

    return link


def near_vectors(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 8_192
) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``id bigint, vector array``.

    Two vectors are linked when their cosine, in double precision, is at
    least ``threshold`` (above 0). ``n_links`` counts the other vectors a
    vector is linked with; ``component_id`` is the smallest id it reaches
    over links; the vector with that id is ``kept``. Vectors of different
    lengths are never linked. Null or zero vectors and vectors with null or
    non-finite components link with nothing. Equal vectors are compared once and counted as
    often as they occur; rows that repeat an id count as one vector each.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near-vectors")
    vectors = vectors.select("id", "vector")
    usable = with_usable_vectors(vectors.filter("id is not null"), "vector").filter(
        F.exists("vector", lambda x: x != 0)
    )
    distinct = scratch.store(
        usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    # One row for each length of vector reaches the driver.
    lengths = distinct.groupBy(F.size("vector").alias("width")).count().collect()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector")
    fitted = sample.toArrow()["vector"].combine_chunks()
    centres = {}
    for width, n in lengths:
        of_length = fitted.filter(pa.compute.equal(pa.compute.list_value_length(fitted), width))
        # A length that the sample lacks has one cell.
        known = _matrix(pa.chunked_array([of_length])) if len(of_length) else np.ones((1, width))
        centres[width] = fit_centres(_unit(known), max(1, min(MAX_CELLS, math.ceil(n / block_rows))))
    n_cells = max(1, sum(map(len, centres.values())))

    cell, visits = T.IntegerType(), T.ArrayType(T.IntegerType())
    schema = T.StructType([*distinct.schema]).add("cell", cell).add("visits", visits)
    placed = scratch.store(distinct.mapInArrow(_assigner(centres, threshold), schema))
    # Cells are cut into blocks; one row for each cell reaches the driver.
    rows_of = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    cuts = [max(1, math.ceil(rows_of.get(c, 0) / block_rows)) for c in range(n_cells)]
    starts = [sum(cuts[:c]) for c in range(n_cells)]
    start, cut = F.array(*map(F.lit, starts)), F.array(*map(F.lit, cuts))
    home = placed.withColumn(
        "block",
        F.get(start, "cell") + F.pmod(F.xxhash64("id"), F.get(cut, "cell")).cast("int"),
    )
    # Blocks of the same cell with a lower or equal number, and all of each visited cell.
    own = F.sequence(F.get(start, "cell"), F.col("block"))
    away = F.flatten(
        F.transform(
            "visits", lambda c: F.sequence(F.get(start, c), F.get(start, c) + F.get(cut, c) - 1)
        )
    )
    columns = ["id", "vector", "copies", "block"]
    visitors = home.select(*columns, F.explode(F.concat(own, away)).alias("visited"))
    pairs = visitors.select("visited", "block").distinct()
    # Renamed to themselves, so that Spark tells the two sides of the comparison apart.
    hosts = home.select(*[F.col(c).alias(c) for c in columns]).join(
        pairs.select(F.col("visited").alias("block"), F.col("block").alias("guest")), "block"
    )
    found = scratch.store(
        hosts.groupBy("block", "guest")
        .cogroup(visitors.groupBy("visited", "block"))
        .applyInArrow(_linker(threshold), "id bigint, links bigint, part bigint")
    )
    component = connected_components(
        found.select(F.col("id").alias("a"), F.col("part").alias("b")), scratch
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(links, "id", "left")
        .join(component.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        vectors.join(known, "vector", "left")
        .select(
            "id",
            F.when(F.col("id").isNull(), F.lit(0))
            .otherwise(F.coalesce("n_links", F.lit(0)))
            .cast("bigint")
            .alias("n_links"),
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
