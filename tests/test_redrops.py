"""Files recognised as dropped again, on made-up exports."""

from __future__ import annotations

from tests.helpers import at, drop_tables

from plantline.operators import redrops
from plantline.operators.redrops import redropped_files
from plantline.session import materialize


def test_copies_point_to_the_earliest_file_that_shares_most(spark):
    a, b, c, d = (f"2024-01-0{n},SKU_A,Store 1,{n}" for n in range(1, 5))
    other_style = "1/1/2024,SKU_A,Store 1,1"
    files = [
        (1, "delivery.csv", at("2024-02-01"), "d", [a, b, c]),
        (2, "delivery.csv", at("2024-02-02"), "d", [c, b, other_style, a]),  # all of 1, one line twice
        (3, "delivery.csv", at("2024-02-03"), "d", [a, b]),  # inside 1 and 2
        (4, "delivery.csv", at("2024-02-04"), "d", [b, a]),  # equals 3, but 1 came first
        (5, "delivery.csv", at("2024-02-05"), "d", [a, d]),  # half is not more than half
        (6, "delivery.csv", at("2024-02-06"), "d", [d, a]),  # equals 5
        (7, "delivery.csv", at("2024-02-07"), "d", ["", "bad"]),
        (8, "production.csv", at("2024-02-08"), "p", ["2024-01-01,SKU_A,Bun,5,1"]),
        (9, "production.csv", at("2024-02-09"), "p", ["2024-01-01,SKU_A,Bun,5,1"]),
    ]
    got = {r[0]: tuple(r[1:]) for r in redropped_files(drop_tables(spark, files)).collect()}
    assert got == {
        2: ("delivery", 1, 3, 3, 7),
        3: ("delivery", 1, 2, 2, 3),
        4: ("delivery", 1, 2, 2, 3),
        6: ("delivery", 5, 2, 2, 5),
        9: ("production", 8, 1, 1, 0),
    }


def test_only_files_that_share_lines_are_compared_whole(spark, monkeypatch):
    stored = {}

    def store(df, label, *where):
        stored[label] = materialize(df, label, *where)
        return stored[label]

    monkeypatch.setattr(redrops, "materialize", store)
    again = ["2024-01-01,SKU_A,Store 1,1"]
    files = [
        (1, "delivery.csv", at("2024-02-01"), "d", again),
        (2, "delivery.csv", at("2024-02-02"), "d", ["2024-01-02,SKU_A,Store 1,2"]),
        (3, "delivery.csv", at("2024-02-03"), "d", again),
    ]
    assert [r.file_id for r in redropped_files(drop_tables(spark, files)).collect()] == [3]
    assert {r.file_id for r in stored["file-lines"].collect()} == {1, 3}
