"""Near-duplicate texts by SimHash, with pigeonhole blocks to find close fingerprints.

A 64-bit fingerprint is cut into blocks. Two fingerprints that differ in at
most d bits agree in all but d blocks, so with d + 2 blocks they agree in at
least two: every pair of blocks with its value is a bucket, close
fingerprints share a bucket, and only rows of one bucket are compared. A bucket too long
for one task is cut into slices, and every two slices meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.components import connected_components
from plantline.llm.tables import Scratch

BITS = 64
_SEED = 42
#: Shingles whose bits are counted at once.
_SHINGLES_AT_ONCE = 65_536
#: Rows that each row is compared with before its bucket's parts are looked at.
_STEPS = 64
#: Fingerprints of a bucket that one slice holds; a task compares two slices.
SLICE_ROWS = 50_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words is one shingle; without words the fingerprint is zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), "int64", len(parts))
    ends = np.cumsum(lengths + 1) - 1
    first, last = ends - lengths, ends[min(words, len(parts)) - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, "int64")
    for at in range(0, len(last), _SHINGLES_AT_ONCE):
        piece = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = [
            digest(joined[a:b], _SEED) for a, b in zip(first[piece].tolist(), last[piece].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view("uint8").reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(counts * 2 > len(last)).view(">i8")[0])


def _fingerprints(words: int):
    @F.pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return of


def block_masks(max_bits: int) -> list[int]:
    """Masks of every pair of blocks, for fingerprints at most ``max_bits`` apart."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def close_links(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Index pairs that connect all rows of a bucket reachable over close pairs.

    ``prints`` holds whole buckets one after another, ``starts`` the first row
    of each row's bucket. Rows are compared with the row 1, 2, 3, ... places
    on, for all buckets at once. In a bucket too long for that, only rows
    outside its largest connected part are then compared with every other
    row: two rows of one part need no comparison, so a very large group of
    near copies costs little more than its size.
    """
    n = len(prints)
    parent = np.arange(n)
    ends = np.searchsorted(starts, starts, side="right")
    links: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = int(parent[i])
        return i

    def connect(a: np.ndarray, b: np.ndarray) -> bool:
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        before = len(links)
        for i, j in zip(a[close].tolist(), b[close].tolist()):
            x, y = root(i), root(j)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((i, j))
        return len(links) > before

    def settle(part: slice) -> None:
        while (parent[part] != (up := parent[parent[part]])).any():
            parent[part] = up

    rows = np.arange(n)
    for step in range(1, _STEPS + 1):
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            break
        apart = rows[parent[rows] != parent[rows + step]]
        if connect(apart, apart + step):
            settle(slice(None))
    for start in np.unique(starts[rows[rows + _STEPS + 1 < ends[rows]]]).tolist():
        bucket = slice(start, int(ends[start]))
        names, sizes = np.unique(parent[bucket], return_counts=True)
        for i in (np.flatnonzero(parent[bucket] != names[sizes.argmax()]) + start).tolist():
            others = np.flatnonzero(parent[bucket] != root(i)) + start
            if connect(np.full(len(others), i), others):
                settle(bucket)
    return np.array(links, "int64").reshape(-1, 2)


def _bucket_linker(max_bits: int):
    """Links the fingerprints that meet in a bucket; rows arrive sorted by bucket."""
    key = ["mask", "bucket", "slices"]

    def links_of(table: pa.Table) -> pa.RecordBatch:
        fresh = np.append(True, np.any([np.diff(table[c].to_numpy()) != 0 for c in key], axis=0))
        starts = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        ids = table["id"].to_numpy()
        pairs = close_links(table["print"].to_numpy().view("uint64"), starts, max_bits)
        return pa.record_batch(
            [pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"]
        )

    def link(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            # The last bucket may go on in the next batch.
            values = [batch[c].to_numpy() for c in key]
            last = np.flatnonzero(np.any([v != v[-1] for v in values], axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0
            if held:
                new = any(held[-1][c][-1] != batch[c][0] for c in key)
                if new or cut:
                    held.append(batch.slice(0, cut))
                    yield links_of(pa.Table.from_batches(held))
                    held, batch = [], batch.slice(cut)
                held.append(batch)
                continue
            if cut:
                yield links_of(pa.Table.from_batches([batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        if held:
            yield links_of(pa.Table.from_batches(held))

    return link


def in_slices(keyed: DataFrame, slice_rows: int) -> DataFrame:
    """``keyed`` rows with ``slices``, the two slices of its bucket that a row meets.

    A row of a bucket of n slices is returned n - 1 times, once beside each
    other slice, so any two rows of a bucket meet. Most buckets are one slice.
    """
    long = (
        keyed.groupBy("mask", "bucket")
        .agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("n"))
        .filter("n > 1")
    )
    own = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.least(own, other) * F.col("n") + F.greatest(own, other))
    return keyed.join(long, ["mask", "bucket"], "left").select(
        *keyed.columns,
        F.explode(F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("slices"),
    )


def near_fingerprints(
    prints: DataFrame, max_bits: int, scratch: Scratch, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """``id, component`` for fingerprints linked with another; ``prints``: ``print, id``.

    ``print`` must not repeat. Fingerprints at most ``max_bits`` apart are linked.
    """
    masks = F.array(*(F.lit(np.uint64(m).astype("int64").item()) for m in block_masks(max_bits)))
    keyed = prints.filter("id is not null").select(
        "id", "print", F.posexplode(masks).alias("mask", "bits")
    )
    keyed = keyed.select("id", "print", "mask", F.col("bits").bitwiseAND(F.col("print")).alias("bucket"))
    links = (
        in_slices(keyed, slice_rows)
        .repartition("mask", "bucket", "slices")
        .sortWithinPartitions("mask", "bucket", "slices", "print")
        .select("id", "print", "mask", "bucket", "slices")
        .mapInArrow(_bucket_linker(max_bits), "a bigint, b bigint")
    )
    return connected_components(links, scratch).withColumnRenamed("node", "id")


def simhash_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``id, print, component_id`` for every row of ``docs`` (``id bigint, text``).

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``max_bits`` bits, the row's own id included. Null and
    empty texts have fingerprint zero and are linked like others. Equal
    fingerprints are compared once, so any number of copies costs one row.
    Rows that repeat an id count as one document, and their groups join.
    Rows without an id link with nothing and have no component.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    printed = scratch.store(docs.select("id", _fingerprints(words)("text").alias("print")))
    reps = scratch.store(printed.groupBy("print").agg(F.min("id").alias("id")))
    near = near_fingerprints(reps, max_bits, scratch)
    groups = reps.join(near, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return printed.join(groups, "print").select(
        "id", "print", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )
