"""Control limits and the breach rule on hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest

from plantline.operators import spc
from tests.helpers import production_frame


def _series(spark, rates, produced=1000):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, r in enumerate(rates):
        p = produced if r is not None else 0
        d = 0 if r is None else round(r * produced / 100)
        rows.append(((start + dt.timedelta(days=i)).isoformat(), "SKU_S", p, d))
    return production_frame(spark, rows)


CASES = [
    ([2] * 8 + [50], None),
    ([2] * 9 + [50], (6.8, 15.178933, 52.336798, False)),
    ([2] * 10 + [50], (6.363636, 14.472545, 49.781270, True)),
    ([50] + [2] * 10, (6.363636, 14.472545, 49.781270, False)),
    ([50] * 10 + [2], (45.636364, 14.472545, 89.053997, False)),
    ([0.1] * 10, (0.1, 0.0, 0.1, False)),
    ([2] * 10 + [50, None], (6.363636, 14.472545, 49.781270, False)),
]


@pytest.mark.parametrize("rates, expected", CASES)
def test_status_cases(spark, rates, expected):
    rows = spc.spc_status(_series(spark, rates)).collect()
    if expected is None:
        assert rows == []
        return
    (row,) = rows
    mean, sigma, ucl, breached = expected
    assert row["mean_defect_pct"] == pytest.approx(mean, abs=1e-6)
    assert row["sigma"] == pytest.approx(sigma, abs=1e-6)
    assert row["ucl"] == pytest.approx(ucl, abs=1e-6)
    assert row["is_breached"] is breached
    assert row["n_obs"] == len(rates)


def test_history_last_row_agrees_with_status(spark):
    p = _series(spark, [2] * 10 + [50])
    history = spc.spc_history(p).orderBy("production_date").collect()
    assert [r["is_breached"] for r in history] == [False] * 10 + [True]
    assert all(r["ucl"] is None for r in history[:9])
    status = spc.spc_status(p).first()
    assert history[-1]["ucl"] == pytest.approx(status["ucl"])
    alerts = spc.spc_alert_history(spc.spc_history(p)).collect()
    assert [(r["alert_date"], r["prior_alerts"]) for r in alerts] == [(dt.date(2024, 1, 11), 0)]
    counts = spc.spc_breach_counts(spc.spc_history(p)).first()
    assert (counts["breach_days"], counts["checked_days"], counts["rank"]) == (1, 2, 1)


def test_limits_include_short_series(spark):
    row = spc.spc_limits(_series(spark, [5])).first()
    assert row["n_obs"] == 1 and row["mean_defect_pct"] == 5.0
    assert row["sigma"] is None and row["ucl"] is None


def test_as_of_uses_rows_up_to_the_day(spark):
    p = _series(spark, [2] * 10 + [50])
    before = spc.spc_status_as_of(p, dt.date(2024, 1, 10)).first()
    assert before["n_obs"] == 10 and before["is_breached"] is False
    assert spc.spc_status_as_of(p, dt.date(2030, 1, 1)).first()["is_breached"] is True
