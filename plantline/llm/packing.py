"""Best-fit packing of tokenised documents into sequences of a fixed length.

Each task packs its documents as they come, into a fixed number of open
sequences. A document goes to the open sequence with the least free space
that still holds it; when none does and all are open, the fullest is closed
and a new one takes its place. Which free spaces occur is kept as bits of one
integer, so the best fit is the lowest set bit from the needed length on.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plantline.llm import words
from plantline.llm.words import (
    Remembered,
    in_symbols,
    latin_words,
    load_tokenizer,
    special_texts,
    split_pieces,
    split_words,
)

SEQUENCE_TOKENS = 4_096
OPEN_SEQUENCES = 256
END_TOKEN = 1
_ID_BYTES = 4
#: Words remembered while packing; other stages use the process's memory too.
REMEMBERED = 200_000
#: Tokens after which a task hands its rows on.
_BATCH_TOKENS = 1 << 20
#: Sequences that one task can number.
_TASK_BITS = 33

PIECES_SCHEMA = (
    "id bigint, piece int, start bigint, length bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)


class OpenSequences:
    """At most ``most`` open sequences, found by their free space."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self._free = 0  # bit n is set if a sequence has n tokens free
        self._by_free: dict[int, list[int]] = {}
        self._open = 0
        self.made = 0

    def _put(self, sequence: int, free: int) -> None:
        if free:
            self._by_free.setdefault(free, []).append(sequence)
            self._free |= 1 << free
            self._open += 1

    def _take(self, free: int) -> int:
        same = self._by_free[free]
        sequence = same.pop()
        if not same:
            self._free ^= 1 << free
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` tokens."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self.most:
                self._take((self._free & -self._free).bit_length() - 1)
            sequence, free = self.made, self.capacity
            self.made += 1
        self._put(sequence, free - length)
        return sequence, self.capacity - free


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_ENCODED: dict[tuple[str, int], Remembered] = {}


def encoder(path: str, most: int = words.REMEMBERED) -> Remembered:
    """Token ids of a piece of text as little-endian 32-bit numbers; remembers ``most`` pieces."""
    if (path, most) not in _ENCODED:
        tokenizer = load_tokenizer(path)
        special, tokenize = special_texts(tokenizer), tokenizer.model.tokenize
        known = Remembered(lambda word: _packed([token.id for token in tokenize(word)]), most)

        def encode(piece: str) -> bytes:
            if special.search(piece):
                return _packed(tokenizer.encode(piece, add_special_tokens=False).ids)
            return b"".join([known[word] for word in split_words(tokenizer, piece)])

        _ENCODED[path, most] = Remembered(encode, most)
    return _ENCODED[path, most]


_LATIN: dict[str, Remembered] = {}


def text_encoder(path: str) -> Callable[[str], bytes]:
    """Encodes whole texts as little-endian 32-bit token ids.

    Latin-1 texts are looked up word by word: they have far fewer different words than
    pieces, which also differ in capitals and punctuation. Other texts go piece by piece.
    """
    tokenizer = load_tokenizer(path)
    special, tokenize = special_texts(tokenizer), tokenizer.model.tokenize
    if path not in _LATIN:
        _LATIN[path] = Remembered(
            lambda word: _packed([token.id for token in tokenize(in_symbols(word))]), REMEMBERED
        )
    ids_of_word = _LATIN[path].__getitem__
    ids_of_piece = encoder(path, REMEMBERED // 2).__getitem__

    def encode(text: str) -> bytes:
        found = None if special.search(text) else latin_words(text)
        if found is None:
            return b"".join(map(ids_of_piece, split_pieces(text)))
        return b"".join(map(ids_of_word, found))

    return encode


def _packer(path: str, capacity: int, most: int):
    end = struct.pack("<I", END_TOKEN)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        sequences = OpenSequences(capacity, most)
        first = TaskContext.get().partitionId() << _TASK_BITS
        step = capacity * _ID_BYTES
        names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 2]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in names]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            rows, held = [], 0
            for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for n, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    length = len(part) // _ID_BYTES
                    sequence, offset = sequences.place(length)
                    start = at // _ID_BYTES
                    rows.append((id_, n, start, length, part, first + sequence, offset))
                held += len(ids) // _ID_BYTES
                if held >= _BATCH_TOKENS:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    return pack


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row for each piece of a document: its token ids and its place in a sequence.

    ``docs`` has ``id bigint, text``. A document's tokens are those of its
    text (null: none) and an end token; documents longer than ``capacity``
    are cut into pieces of that length, others stay whole. ``start`` counts
    the document's tokens before the piece, ``ids`` holds the piece's token
    ids as little-endian 32-bit numbers. Rows that repeat are packed each.
    Documents stay in the task that reads them; nothing is shuffled.
    """
    return docs.select("id", "text").mapInArrow(
        _packer(tokenizer_file, capacity, open_sequences), PIECES_SCHEMA
    )
