"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.llm.kd_search import top_k_inner_product
from plantline.llm.near_vectors import near_vectors
from plantline.llm.tables import with_usable_vectors


def _frame(spark, rows, kind="double"):
    return spark.createDataFrame(rows, f"id bigint, vector array<{kind}>, rank string")


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_search_equals_brute_force_with_ties(spark, shard_rows):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (300, 4)).astype(float)
    points[100:200] = points[100]  # a third of the rows are one vector
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    df = _frame(spark, rows + rows[:5])
    got = top_k_inner_product(
        df.filter("id % 20 = 0"), df, 5, shard_rows=shard_rows, query_rows=7
    ).collect()
    want = set()
    for q in range(0, 300, 20):
        order = sorted((-float(points[i] @ points[q]), i) for i in range(300) if i != q)[:5]
        want |= {(q, n + 1, i, -minus) for n, (minus, i) in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_in_few_or_no_rows(spark):
    df = _frame(spark, [(1, [1.0, 2.0], None), (2, [3.0, 4.0], None), (None, [9.0, 9.0], None)])
    assert [tuple(r) for r in top_k_inner_product(df.filter("id = 1"), df).collect()] == [
        (1, 1, 2, 11.0)
    ]
    assert top_k_inner_product(df.limit(0), df.limit(0)).collect() == []


ODD = [
    (900, None, "x"),
    (901, [0.0] * 16, "x"),
    (902, [float("nan")] + [1.0] * 15, "x"),
    (903, [None] + [1.0] * 15, "x"),
    (904, [1.0, 2.0], "x"),
    (905, [float("inf")] + [1.0] * 15, "x"),
]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = base[rng.integers(0, 12, 200)] + rng.normal(size=(200, 16)) * 0.22
    points = np.concatenate([base, near, np.repeat(base[:1], 90, axis=0) * 3])
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    got = near_vectors(_frame(spark, rows + ODD), 0.9, block_rows=25).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    part = np.arange(len(points))
    while True:
        low = np.minimum(part, np.where(linked, part, len(part)).min(axis=1))
        if (low == part).all():
            break
        part = low
    want = {(i, int(n), int(c), i == c) for i, (n, c) in enumerate(zip(linked.sum(axis=1), part))}
    want |= {(i, 0, i, True) for i, _, _ in ODD}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors(_frame(spark, ODD).limit(0)).collect() == []
    assert near_vectors(_frame(spark, ODD[:1])).count() == 1


def test_usable_vectors(spark):
    rows = [*ODD, (1, [1.0] * 16, "x"), (2, [2.0] * 16, "x")]
    kept = with_usable_vectors(_frame(spark, rows).filter(F.col("id") != 901), "vector")
    assert {r["id"] for r in kept.collect()} == {1, 2, 904}


def test_vectors_of_every_length_are_compared_within_it(spark):
    random = np.random.default_rng(3)
    rows = [(i, (np.eye(n)[i % 2] + random.normal(0, 0.3, n)).tolist()) for i in range(300) for n in [2 + (i % 20 == 0)]]
    frame = spark.createDataFrame(rows, "id bigint, vector array<double>")
    groups = {r.id: r for r in near_vectors(frame, block_rows=64).collect()}
    best = {}
    for r in top_k_inner_product(frame, frame, k=3, shard_rows=70).collect():
        best.setdefault(r.query_id, []).append((r.rank, r.id))
    for i, vector in rows:
        others = [(j, np.array(v)) for j, v in rows if j != i and len(v) == len(vector)]
        cosines = [np.dot(vector, v) / np.linalg.norm(vector) / np.linalg.norm(v) for _, v in others]
        assert groups[i].n_links == sum(c >= 0.9 for c in cosines)
        nearest = sorted((-np.dot(vector, v), j) for j, v in others)[:3]
        assert [j for _, j in sorted(best[i])] == [j for _, j in nearest]
