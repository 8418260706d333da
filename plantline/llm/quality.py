"""Text quality from logistic regression over hashed word n-grams.

Features are the single words and pairs of neighbouring words of a text, and
runs of up to three word shapes: letter case, attached signs, and whether the
word repeats the one before. They are hashed into a table of weights, which
is trained one text at a time by follow-the-regularised-leader updates. A
score is the sparse dot product of a text's features with the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.words import Remembered

HASH_BITS = 18
#: Labelled texts that a model is trained on, at most, half of them for each label.
TRAINING_TEXTS = 6_000
KEEP_SCORE = 0.7
#: Place of the constant term, behind the hashed ones.
CONSTANT = 1 << HASH_BITS
_SCALE = 10.0

#: Letters and digits by the sign that stands for them in a word's shape.
_SIGNS = {ord(c): "X" for c in map(chr, range(0x250)) if c.isupper()}
_SIGNS |= {ord(c): "x" for c in map(chr, range(0x250)) if c.isalpha() and not c.isupper()}
_SIGNS |= {ord(c): "9" for c in "0123456789"}
_RUN = re.compile(r"(.)\1+")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio
_WORD, _SHAPE = np.uint64(1), np.uint64(2)


def _describe(word: str) -> int:
    """Hashes of a word's lower-case text and, in the low half, of its shape."""
    shape = _RUN.sub(r"\1", word.translate(_SIGNS))
    return zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape.encode())


# Few, as packing later remembers pieces in the same Python processes.
_WORDS = Remembered(_describe, most=250_000)


def _mix(kind: np.uint64, *hashes: np.ndarray) -> np.ndarray:
    mixed = kind
    for part in hashes:
        mixed = (mixed ^ part) * _SPREAD
        mixed ^= mixed >> np.uint64(29)
    return (mixed * _SPREAD) >> np.uint64(64 - HASH_BITS)


def places(text: str | None) -> np.ndarray:
    """Where the text's n-grams stand in the weight table, repeats included."""
    words = (text or "").split()
    known = np.fromiter(map(_WORDS.__getitem__, words), "uint64", len(words))
    again = np.append(False, known[1:] == known[:-1])[: len(known)]
    shapes = (known << np.uint64(32)) + again.astype("uint64")
    return np.concatenate(
        [
            _mix(_WORD, known),
            _mix(_WORD, known[:-1], known[1:]),
            _mix(_SHAPE, shapes),
            _mix(_SHAPE, shapes[:-1], shapes[1:]),
            _mix(_SHAPE, shapes[:-2], shapes[1:-1], shapes[2:]),
        ]
    ).astype("int64")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places and their values: shares of the n-grams, times a scale.

    The last feature is the constant term, also of texts without words.
    """
    at, counts = np.unique(places(text), return_counts=True)
    values = counts * (_SCALE / max(1, counts.sum()))
    return np.append(at, CONSTANT), np.append(values, 1.0)


def train(
    texts: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rounds: int = 3,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.05,
) -> np.ndarray:
    """Weights from FTRL-proximal updates over the texts' features, in order."""
    pull, squares = np.zeros(CONSTANT + 1), np.zeros(CONSTANT + 1)

    def weights(at) -> np.ndarray:
        z, n = pull[at], squares[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(rounds):
        for (at, values), label in zip(texts, labels):
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now @ values, -35, 35))) - label
            slope = error * values
            grown = squares[at] + slope**2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weights(slice(None))


def _trainer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [features(t.as_py()) for t in batch["text"]]
        labels += batch["label"].to_pylist()
    weights = train(texts, np.array(labels, float)).astype("float32")
    yield pa.record_batch([pa.array([weights.tobytes()], pa.binary())], names=["weights"])


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS
) -> np.ndarray:
    """The weight table learned from ``docs`` (``id, text``) and ``labels`` (``id, label``).

    Labels are 0 or 1, others are ignored. At most ``most_texts`` labelled
    texts are used, half of them for each label, picked by a hash of the id;
    one task trains on them. Without labels every weight is zero.
    """
    picked = None
    for label in (0, 1):
        of_label = labels.filter((F.col("label") == label) & F.col("id").isNotNull())
        some = of_label.select("id", "label").distinct().orderBy(F.xxhash64("id"), "id")
        some = some.limit(most_texts // 2)
        picked = some if picked is None else picked.unionAll(some)
    # The sample is bounded, so it can be sent to every task and its texts fit one.
    sample = docs.select("id", "text").join(F.broadcast(picked), "id")
    order = [F.xxhash64(F.lit(1), "id"), F.col("id"), F.col("text")]
    sample = sample.repartition(1).sortWithinPartitions(*order).select("text", "label")
    trained = sample.mapInArrow(_trainer, "weights binary").first()
    return np.frombuffer(trained[0], "float32") if trained else np.zeros(CONSTANT + 1, "float32")


def quality_score(weights: np.ndarray, text: Column) -> Column:
    """Probability, by ``weights``, that a text's label is 1; null texts count as empty."""
    table = weights.astype("float64")

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            sums = [
                table[CONSTANT] + _SCALE * (table[at].mean() if len(at) else 0.0)
                for at in map(places, batch)
            ]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))), dtype="float64")

    return score(text)
