"""Date normalisation: hand cases and a brute-force comparison over real texts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from plantline.functions.dates import MONTH_NAMES, date_lookup

HAND_CASES = {
    "2024-04-18": dt.date(2024, 4, 18),
    "3/9/2024": dt.date(2024, 3, 9),
    "03/09/2024": dt.date(2024, 3, 9),
    "3/9/24": dt.date(2024, 3, 9),
    "3-9-2024": dt.date(2024, 3, 9),
    "2024/3/9": dt.date(2024, 3, 9),
    "20240309": dt.date(2024, 3, 9),
    "9-Mar-24": dt.date(2024, 3, 9),
    "09-mar-2024": dt.date(2024, 3, 9),
    "9-Mar-2024": dt.date(2024, 3, 9),
    "Mar 9, 2024": dt.date(2024, 3, 9),
    "March 9, 2024": dt.date(2024, 3, 9),
    "May 9, 2024": dt.date(2024, 5, 9),
    "2024-03-09 14:30:00": dt.date(2024, 3, 9),
    "2024-03-09T14:30:00": dt.date(2024, 3, 9),
    "3/9/2024 14:30": dt.date(2024, 3, 9),
    "3/9/2024 2:30 PM": dt.date(2024, 3, 9),
    " 2024-03-09 ": dt.date(2024, 3, 9),
    "13/9/2024": dt.date(2024, 9, 13),
    "2/29/2024": dt.date(2024, 2, 29),
    "2/29/2023": None,
    "2/30/2024": None,
    "45360": None,
    "2024": None,
    "junk": None,
    "TBD": None,
    "": None,
    "2024-13-01": None,
    "2024-03-09 24:00:00": None,
    "3/9/2024 13:30 PM": None,
    "24-03-09": None,
    "Sept 9, 2024": None,
}


def brute_force(text: str) -> dt.date | None:
    """Plain-Python statement of the accepted styles, tried in order."""
    s = text.strip(" ")
    months = {n: i + 1 for i, n in enumerate(MONTH_NAMES)}
    abbr = {n[:3]: i + 1 for i, n in enumerate(MONTH_NAMES)}
    d12, y4 = r"(\d{1,2})", r"(\d{4})"
    styles = [
        (rf"{y4}-{d12}-{d12}", lambda g: (g[0], g[1], g[2])),
        (rf"{y4}/{d12}/{d12}", lambda g: (g[0], g[1], g[2])),
        (rf"{d12}/{d12}/{y4}", lambda g: (g[2], g[0], g[1])),
        (rf"{d12}/{d12}/{y4}", lambda g: (g[2], g[1], g[0])),
        (rf"{d12}/{d12}/(\d{{2}})", lambda g: (2000 + int(g[2]), g[0], g[1])),
        (rf"{d12}-{d12}-{y4}", lambda g: (g[2], g[0], g[1])),
        (r"(\d{4})(\d{2})(\d{2})", lambda g: (g[0], g[1], g[2])),
        (rf"{d12}-([A-Za-z]{{3}})-{y4}", lambda g: (g[2], abbr.get(g[1].lower()), g[0])),
        (rf"{d12}-([A-Za-z]{{3}})-(\d{{2}})", lambda g: (2000 + int(g[2]), abbr.get(g[1].lower()), g[0])),
        (rf"([A-Za-z]{{3}}) {d12}, {y4}", lambda g: (g[2], abbr.get(g[0].lower()), g[1])),
        (rf"([A-Za-z]+) {d12}, {y4}", lambda g: (g[2], months.get(g[0].lower()), g[1])),
        (rf"{y4}-{d12}-{d12} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d", lambda g: (g[0], g[1], g[2])),
        (rf"{y4}-{d12}-{d12}T([01]?\d|2[0-3]):[0-5]\d:[0-5]\d", lambda g: (g[0], g[1], g[2])),
        (rf"{d12}/{d12}/{y4} ([01]?\d|2[0-3]):[0-5]\d", lambda g: (g[2], g[0], g[1])),
        (rf"{d12}/{d12}/{y4} (0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]", lambda g: (g[2], g[0], g[1])),
    ]
    for pattern, pick in styles:
        m = re.fullmatch(pattern, s, flags=re.ASCII)
        if not m:
            continue
        y, mo, d = pick(m.groups())
        if mo is None:
            continue
        try:
            return dt.date(int(y), int(mo), int(d))
        except ValueError:
            continue
    return None


def _parse_all(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    return {r["date"]: r["parsed"] for r in date_lookup(df, "date").collect()}


def test_hand_cases(spark):
    parsed = _parse_all(spark, list(HAND_CASES))
    for text, expected in HAND_CASES.items():
        assert parsed[text] == expected, text


def test_brute_force_agrees_on_hand_cases():
    for text, expected in HAND_CASES.items():
        assert brute_force(text) == expected, text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force_on_every_date_text(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    texts = (
        spark.read.parquet(f"{base}/production_log.parquet").select("date")
        .unionByName(spark.read.parquet(f"{base}/delivery_log.parquet").select("date"))
        .filter(F.col("date").isNotNull())
        .distinct()
    )
    got = {r["date"]: r["parsed"] for r in date_lookup(texts, "date").collect()}
    assert got
    for text, value in got.items():
        assert value == brute_force(text), text
