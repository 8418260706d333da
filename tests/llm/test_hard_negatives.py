from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from plantline.llm import hard_negatives
from plantline.llm.hilbert import curve_places
from plantline.llm.queries import label_negatives


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    places = curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    steps = np.diff(cells[np.argsort(places)], axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


def compared_with_all(rows: list[tuple]) -> set[tuple]:
    """Every anchor's positives and negatives from all pairs of rows."""
    usable = [
        (i, label, [int(np.floor(np.float64(x) * 256)) for x in vector])
        for i, vector, label in rows
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector)
    ]
    out = set()
    for anchor, own, asked in usable:
        if anchor % 100:
            continue
        scores = [
            (-sum(x * y for x, y in zip(asked, vector)), i, label)
            for i, label, vector in usable
            if i != anchor and len(vector) == len(asked)
        ]
        for minus, positive, _ in sorted(s for s in scores if s[2] == own)[:5]:
            fitting = sorted(s for s in scores if s[2] != own and 80 * -minus <= -100 * s[0] <= 100 * -minus)
            for rank, (score, negative, _) in enumerate(fitting[:5], start=1):
                out.add((anchor, positive, rank, negative, -minus, -score))
    return out


def test_negatives_of_every_anchor(spark, monkeypatch):
    # Small blocks and groups, so that anchors choose among many.
    for name, value in {"GROUP_ZONES": 3, "GROUP_ANCHORS": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(5)
    rows = []
    for i in range(3_000):
        width = 3 if i % 10 == 0 and i % 100 or i == 300 else 6
        near = np.eye(width)[i % 3] + random.normal(0, 0.2, width)
        # Rounded, so that many scores are equal.
        rows.append((i, [float(x) for x in np.round(near, 1)], i * 7 % 5))
    rows += [
        (10_000, None, 1),
        (10_100, [], 1),
        (10_200, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
        (10_300, [float("nan")] * 6, 1),
        (10_400, [1.0] * 6, None),
        (10_500, [1.0] * 6, 77),  # alone in its label
        (10_600, [0.0] * 6, 2),
        (10_700, [-1.0] * 6, 3),
        (10_800, [1.0] * 9, 4),  # alone in its length
    ]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    rows = [(r.vec_id, r.embedding, r.label) for r in frame.collect()]
    repeated = frame.unionByName(frame.filter("vec_id % 9 = 0")).withColumn("block", frame.label)
    missing = spark.createDataFrame([(None, [1.0] * 6, 1, 1)], repeated.schema)
    found = [tuple(r) for r in label_negatives(repeated.unionByName(missing)).collect()]
    expected = compared_with_all(rows)
    assert len(found) == len(expected) > 500
    assert set(found) == expected


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert label_negatives(none).collect() == []
