"""Distributed positions and running maxima against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plantline.operators.ordering import (
    with_group_position,
    with_position,
    with_prior_max,
    with_ranks,
)


def test_position_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(7)
    got = {r["id"]: r["pos"] for r in with_position(df, [F.asc("v"), F.asc("id")], "pos").collect()}
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_group_position_with_one_hot_group(spark):
    rows = [(i, "hot" if i % 3 else f"g{i % 7}") for i in range(900)]
    df = spark.createDataFrame(rows, "id bigint, g string").repartition(5)
    got = {r["id"]: r["k"] for r in with_group_position(df, ["g"], [F.asc("id")], "k").collect()}
    expected = {}
    for g in {g for _, g in rows}:
        ids = sorted(i for i, gg in rows if gg == g)
        expected.update({i: k + 1 for k, i in enumerate(ids)})
    assert got == expected


def test_ranks_of_several_orders_within_groups(spark):
    rng = random.Random(5)
    rows = [(f"g{i % 2}", i, rng.choice([None, 0.0, 1.5, 2.5]), rng.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id bigint, rate double, units bigint")
    ranks = {"worst": -F.col("rate"), "best": F.col("rate"), "volume": F.col("units")}
    got = with_ranks(df, ["g", "id"], ranks, ["g"]).collect()
    sort_values = {
        "worst": lambda r: (r[2] is None, -(r[2] or 0), r[1]),
        "best": lambda r: (r[2] is None, r[2] or 0, r[1]),
        "volume": lambda r: (r[3], r[1]),
    }
    assert len(got) == 300
    for name, value in sort_values.items():
        for g in ("g0", "g1"):
            expected = [r[1] for r in sorted((r for r in rows if r[0] == g), key=value)]
            found = sorted((r[name], r["id"]) for r in got if r["g"] == g)
            assert found == [(n + 1, i) for n, i in enumerate(expected)]


def test_prior_max_across_blocks(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 10_000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(4)
    got = {
        r["id"]: r["m"]
        for r in with_prior_max(df, [F.asc("id")], "v", "m", block_rows=37).collect()
    }
    best = None
    for i, v in sorted(rows):
        assert got[i] == best
        best = v if best is None else max(best, v)


def test_many_rows_with_more_columns_keep_every_row(spark):
    rows = spark.range(125_000).select(
        "id",
        (F.xxhash64("id") % 1000).alias("v"),
        F.concat(F.lit("export_"), F.sha2(F.col("id").cast("string"), 256)).alias("name"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("g"),
    )
    numbered = with_position(rows, [F.asc("v"), F.asc("id")], "pos")
    assert _places(numbered, "pos") == (125_000, 125_000, 125_000, 1, 125_000)
    grouped = with_group_position(rows, ["g"], [F.asc("id")], "pos").filter("g = 'hot'")
    assert _places(grouped, "pos") == (41_667, 41_667, 41_667, 1, 41_667)
    prior = with_prior_max(rows, [F.asc("id")], "id", "before", block_rows=1_000)
    wrong = prior.filter("id > 0 and not before <=> id - 1")
    assert prior.count() == 125_000 and wrong.count() == 0


def _places(rows, name):
    """Rows, distinct rows, distinct places, first and last place, all columns read."""
    return tuple(
        rows.agg(
            F.count("name"),
            F.count_distinct("id", "name"),
            F.count_distinct(name),
            F.min(name),
            F.max(name),
        ).first()
    )
