"""Token ids stored so that any of them can be read by itself.

Ids are cut into chunks of eight bits. The first level holds the lowest chunk of
every id; ids that have more go on in the next level, and a bitmap tells which do.
A directory of counts over the bitmap gives an id's place in the next level, so
one id is read from a byte of each level, without decoding any other.

A token file is a Parquet table of segments, each holding the codes of some
million ids as binary columns, so Spark writes and reads it on any storage and a
failed task leaves nothing behind. Documents lie in it in the order of their ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.packing import encoder
from plantline.llm.tables import Scratch
from plantline.llm.words import split_pieces

END_TOKEN = 2
#: Ids after which a segment is closed; a document never lies in two.
SEGMENT_TOKENS = 1 << 20
_CHUNK_BITS = 8
#: Bits of a continuation bitmap between two entries of its rank directory.
_RANK_BITS = 512

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("start", pa.int64()),
        ("tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
        ("levels", pa.list_(_LEVEL)),
    ]
)
SEGMENT_SCHEMA = (
    "part int, segment int, start bigint, tokens bigint, doc_ids array<bigint>, "
    "doc_starts array<bigint>, levels array<struct<chunks binary, more binary, ranks binary>>"
)


@dataclass(frozen=True)
class Level:
    """One chunk of every id that reaches this level, and which ids go on."""

    chunks: np.ndarray
    more: np.ndarray
    ranks: np.ndarray

    def rank(self, at: int) -> int:
        """How many of the first ``at`` ids go on: their places in the next level."""
        entry = at // _RANK_BITS
        count = int(self.ranks[entry])
        first, last = entry * _RANK_BITS // 8, at // 8
        count += int.from_bytes(self.more[first:last].tobytes(), "little").bit_count()
        if at % 8:
            count += (int(self.more[last]) & ((1 << at % 8) - 1)).bit_count()
        return count


class TokenCodes:
    """Directly addressable codes of a sequence of unsigned 32-bit ids."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> TokenCodes:
        levels, rest = [], ids.astype("uint32")
        while len(rest) or not levels:
            above = rest >> _CHUNK_BITS
            goes_on = above > 0
            # One entry more than there are blocks, so that the end has a rank too.
            padded = np.zeros((len(rest) // _RANK_BITS + 1) * _RANK_BITS, bool)
            padded[: len(rest)] = goes_on
            counts = padded.reshape(-1, _RANK_BITS).sum(axis=1)
            ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<u4")
            more = np.packbits(padded, bitorder="little")
            levels.append(Level((rest & 0xFF).astype("uint8"), more, ranks))
            rest = above[goes_on]
        return cls(levels)

    def __getitem__(self, at: int) -> int:
        """The id at one place."""
        found = 0
        for n, level in enumerate(self.levels):
            found |= int(level.chunks[at]) << _CHUNK_BITS * n
            if not int(level.more[at // 8]) >> at % 8 & 1:
                break
            at = level.rank(at)
        return found

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, from their own bytes of every level."""
        ids = np.zeros(stop - start, "uint32")
        places = np.arange(stop - start)
        for n, level in enumerate(self.levels):
            if not len(places):
                break
            ids[places] |= level.chunks[start:stop].astype("uint32") << np.uint32(_CHUNK_BITS * n)
            first = start // 8
            bits = np.unpackbits(level.more[first : (stop + 7) // 8], bitorder="little")
            places = places[bits[start - 8 * first : stop - 8 * first].astype(bool)]
            start, stop = level.rank(start), level.rank(stop)
        return ids

    def to_rows(self) -> list[dict[str, bytes]]:
        return [
            {"chunks": x.chunks.tobytes(), "more": x.more.tobytes(), "ranks": x.ranks.tobytes()}
            for x in self.levels
        ]

    @classmethod
    def from_rows(cls, rows: pa.ListScalar) -> TokenCodes:
        """Codes over the stored bytes themselves; nothing is copied or decoded."""

        def column(row: pa.StructScalar, name: str, kind: str) -> np.ndarray:
            return np.frombuffer(row[name].as_buffer(), kind)

        return cls(
            [Level(column(r, "chunks", "u1"), column(r, "more", "u1"), column(r, "ranks", "<u4")) for r in rows]
        )


def _encoded(path: str):
    end = struct.pack("<I", END_TOKEN)

    def narrow(ids: bytes) -> tuple[int, bytes]:
        """The ids in as few bytes each as the largest needs, which halves what is sorted."""
        wide = np.frombuffer(ids, "<u4")
        width = np.min_scalar_type(wide.max()).itemsize
        return width, wide.astype(f"<u{width}").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(path).__getitem__
        for batch in batches:
            texts = (text.as_py() or "" for text in batch["text"])
            rows = [narrow(b"".join(map(ids_of, split_pieces(text))) + end) for text in texts]
            columns = [pa.array([w for w, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())]
            yield pa.record_batch([batch["id"], *columns], names=["id", "width", "ids"])

    return encode


def _segmenter(segment_tokens: int):
    """Cuts a task's documents, as they come, into segments."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        docs: list[int | None] = []
        starts: list[int] = []
        held: list[np.ndarray] = []
        tokens = 0

        def close() -> pa.RecordBatch:
            codes = TokenCodes.of(np.concatenate(held))
            row = (part, segment, start, tokens, docs, starts, codes.to_rows())
            columns = [pa.array([x], f.type) for x, f in zip(row, _SEGMENT)]
            return pa.record_batch(columns, schema=_SEGMENT)

        for batch in batches:
            for id_, width, ids in zip(*(batch[c].to_pylist() for c in ("id", "width", "ids"))):
                docs.append(id_)
                starts.append(tokens)
                held.append(np.frombuffer(ids, f"<u{width}"))
                tokens += len(held[-1])
                if tokens >= segment_tokens:
                    yield close()
                    segment, start = segment + 1, start + tokens
                    docs, starts, held, tokens = [], [], [], 0
        if docs:
            yield close()

    return cut


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Write the token ids of ``id bigint, text`` to a new folder ``path``, in ascending id order.

    A document's ids are those of its whole text (null: none) and an end
    token. Rows without an id come first; rows that repeat an id stay
    together, in the order of their token ids.
    """
    scratch = Scratch(docs.sparkSession, "token-ids")
    schema = "id bigint, width int, ids binary"
    # Stored, because the sort by ranges reads its input twice.
    encoded = docs.select("id", "text").mapInArrow(_encoded(tokenizer_file), schema)
    encoded = scratch.store(encoded, compression="zstd")
    # The hash lets many rows with one id lie in several ranges. Samples of these
    # columns reach the driver, so the ids themselves only settle the order inside a range.
    order = [F.asc("id"), F.xxhash64("ids")]
    ordered = encoded.repartitionByRange(*order).sortWithinPartitions(*order, F.asc("ids"))
    segments = ordered.mapInArrow(_segmenter(segment_tokens), SEGMENT_SCHEMA)
    segments.write.option("compression", "zstd").parquet(path)
    scratch.drop(encoded)


def _parts(stored: DataFrame) -> DataFrame:
    """``part, before, size``: one row for each task that wrote, from two small columns."""
    sizes = stored.groupBy("part").agg(F.sum("tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))


def token_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments stored at ``path``; ``start`` counts all ids before a segment's first."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    placed = stored.join(F.broadcast(_parts(stored).drop("size")), "part")
    return placed.withColumn("start", F.col("before") + F.col("start")).drop("before")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for n in range(len(batch)):
            codes = TokenCodes.from_rows(batch["levels"][n])
            first = batch["start"][n].as_py()
            starts = [*batch["doc_starts"][n].as_py(), batch["tokens"][n].as_py()]
            crcs = [zlib.crc32(codes.read(a, b).astype("<u4")) for a, b in zip(starts, starts[1:])]
            columns = [
                batch["doc_ids"][n].values,
                pa.array([first + a for a in starts[:-1]], pa.int64()),
                pa.array(np.diff(starts), pa.int64()),
                pa.array(crcs, pa.int64()),
            ]
            yield pa.record_batch(columns, names=names)


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every document, read from its token file."""
    schema = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    columns = ["start", "tokens", "doc_ids", "doc_starts", "levels"]
    return token_segments(spark, path).select(*columns).mapInArrow(_documents, schema)


def tokens_between(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """``start, ids array<bigint>``: the stored ids from ``start`` up to ``stop``.

    One row for each segment that holds some of them. Files of other tasks are
    skipped, and only the wanted ids are decoded.
    """
    parts = _parts(spark.read.schema(SEGMENT_SCHEMA).parquet(path))
    held = parts.filter((F.col("before") < stop) & (F.col("before") + F.col("size") > start))
    first_part, last_part = held.agg(F.min("part"), F.max("part")).first()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                first, size = batch["start"][n].as_py(), batch["tokens"][n].as_py()
                low, high = max(start - first, 0), min(stop - first, size)
                ids = TokenCodes.from_rows(batch["levels"][n]).read(low, high)
                columns = [pa.array([first + low], pa.int64()), pa.array([ids.tolist()], pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["start", "ids"])

    wanted = token_segments(spark, path).filter(
        F.col("part").between(first_part, last_part)
        & (F.col("start") < stop)
        & (F.col("start") + F.col("tokens") > start)
    )
    return wanted.select("start", "tokens", "levels").mapInArrow(cut, "start bigint, ids array<bigint>")
