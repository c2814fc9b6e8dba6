"""Contradictions, label changes, trailing years, feed gaps and the report cube on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlens.jobs import trends

PERIOD = "symbol string, fiscal_year int, period_name string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_contradictions_beyond_rounding(spark):
    checks = trends.STATEMENT_CHECKS["balancesheet"]
    amounts = ["equity_capital", "reserves", "borrowings", "other_liabilities", "total_liabilities", "fixed_assets", "cwip",
               "investments", "other_assets", "total_assets"]
    given = [("fine", 1, 2, 3, 4, 10, 5, 0, 0, 5, 10), ("rounded", 1, 2, 3, 4, 12, 5, 0, 0, 5, 12), ("liabilities", 1, 2, 3, 4, 13, 5, 0, 0, 5, 12),
             ("missing", 1, None, 3, 4, 99, 5, 0, 0, 5, 10), ("both", 0, 0, 0, 0, 50, 0, 0, 0, 0, 10)]
    df = spark.createDataFrame([(s, 2023, "Mar 2023", *v) for s, *v in given], PERIOD + "".join(f", {a} int" for a in amounts))
    df = df.select(*df.columns[:3], *[df[a].cast("decimal(18,2)") for a in amounts])
    got = [(s, check, stated, computed) for s, _, _, check, stated, computed in rows(trends.contradictions(df, checks))]
    assert sorted(got) == [("both", "balance", 10, 50), ("both", "total_assets", 10, 0), ("both", "total_liabilities", 50, 0),
                           ("liabilities", "total_liabilities", 13, 10), ("missing", "balance", 10, 99)]


def test_label_moves_across_a_gap(spark, monkeypatch):
    labels = [("A", 2020, "Mar 2020", "WEAK"), ("A", 2022, "Mar 2022", "WEAK"), ("A", 2022, "Sep 2022", "GOOD"), ("A", 2023, "Mar 2023", "GOOD"),
              ("B", 2021, "Mar 2021", "WEAK"), ("B", 2022, "Mar 2022", "GOOD"), ("B", 2023, "Mar 2023", "WEAK"), ("C", 2023, "Mar 2023", "GOOD")]
    monkeypatch.setattr(trends, "health_score_labels", lambda *_: spark.createDataFrame(labels, PERIOD + ", label string"))
    assert rows(trends.label_transitions(spark, "")) == [(2022, "WEAK", "GOOD", 2), (2023, "GOOD", "WEAK", 1)]


def test_trailing_years_need_four_quarters(spark):
    quarters = [("A", 2022 + i // 4, i % 4 + 1, 10 * (i + 1), -10 if i < 4 else -5) for i in range(8)]
    quarters += [("B", 2023, q, 1, 1) for q in (1, 2, 4)] + [("B", 2024, 1, 1, 1)]
    df = spark.createDataFrame(quarters, "symbol string, fiscal_year int, quarter int, revenue int, net_profit int")
    got = rows(trends.trailing_years(df))
    assert [r[:5] for r in got] == [("A", 2022, 4, 100, -40), ("A", 2023, 1, 140, -35), ("A", 2023, 2, 180, -30), ("A", 2023, 3, 220, -25),
                                    ("A", 2023, 4, 260, -20)]
    assert [r[5:] for r in got] == [(None, None)] * 4 + [(pytest.approx(1.6), 0.5)]


def test_gaps_match_a_plain_search(spark):
    rng, day = random.Random(3), dt.datetime(2026, 3, 2)
    start, end = dt.timedelta(hours=3, minutes=45), dt.timedelta(hours=10)
    ticks = [("busy", 1.0, day + start + dt.timedelta(seconds=rng.choice([rng.uniform(0, 22500), rng.uniform(9000, 9100)]))) for _ in range(300)]
    ticks += [("edges", 1.0, day + start), ("edges", 1.0, day + end), ("even", 1.0, day + (start + end) / 2), ("odd", 0.0, day + 2 * start),
              ("odd", None, day + 2 * start), ("odd", float("nan"), day + 2 * start), ("odd", 1.0, day + end + dt.timedelta(seconds=1)),
              ("later", 1.5, day + dt.timedelta(days=1, hours=3, minutes=46, milliseconds=250))]
    got = {(s, str(d)): (a, g) for s, d, a, g in trends.longest_gaps(
        spark.createDataFrame(ticks * 2, "symbol string, price double, event_ts timestamp_ntz")).collect()}
    assert len(got) == 10
    times = [day + start, *sorted(t for s, _, t in ticks if s == "busy"), day + end]
    seconds, first = max(((b - a).total_seconds(), a) for a, b in zip(times, times[1:]))
    assert got["busy", "2026-03-02"] == (first, pytest.approx(seconds))
    assert got["even", "2026-03-02"] == (day + start, 11250)
    for symbol in ("edges", "odd", "later"):
        assert got[symbol, "2026-03-02"] == (day + start, 22500)
    assert got["later", "2026-03-03"] == (day + dt.timedelta(days=1, hours=3, minutes=46, milliseconds=250), 22439.75)


def test_cube_covers_every_selection(spark):
    facts = spark.createDataFrame(
        [("A", "IT", 2022, "GOOD", 100, 10, 20, 0.6), ("A", "IT", 2023, "WEAK", 100, -10, 0, 0.2), ("B", "Tea", 2023, "Unrated", 0, 5, 5, None)],
        "symbol string, sector_name string, fiscal_year int, label string, revenue int, net_profit int, operating_profit int, score_4dp double")
    got = {r[:3]: r[3:] for r in map(tuple, trends.cube_of(facts).collect())}
    assert got[None, None, None] == (2, 200, 5, 0.025, 0.125, pytest.approx(0.4))
    assert got["IT", None, None] == (1, 200, 0, 0, 0.1, pytest.approx(0.4)) and got[None, 2023, None] == (2, 100, -5, -0.05, 0.05, 0.2)
    assert got["Tea", 2023, "Unrated"] == (1, 0, 5, None, None, None)
    # three finest rows; pairs: 3 sector-year, 3 sector-label, 3 year-label; singles: 2 + 2 + 3; one total
    assert len(got) == 3 + 9 + 7 + 1
    assert trends.cube_of(facts.limit(0)).count() == 0
