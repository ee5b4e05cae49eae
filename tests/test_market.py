"""Returns around releases, against a plain search. All prices are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from docsignals.operators.market import hourly_edges, release_returns

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
TICKS = "tick_id bigint, asset string, time timestamp, price double"


def returns(spark, ticks, releases, minutes=30) -> list[tuple]:
    ticks = spark.createDataFrame(ticks, TICKS)
    releases = spark.createDataFrame(releases, "doc_date date, released_at timestamp")
    return [tuple(r) for r in release_returns(ticks, hourly_edges(ticks), releases, minutes).collect()]


def searched(ticks, releases, minutes=30) -> list[tuple]:
    good = [t for t in ticks if None not in t[1:] and t[3] == t[3]]
    out = []
    for day, at in sorted(releases):
        for asset in sorted({t[1] for t in good}):
            mine = [t for t in good if t[1] == asset]
            before = max(((t[2], t[0], t[3]) for t in mine if t[2] < at), default=None)
            after = [t for t in mine if t[2] >= at + timedelta(minutes=minutes)]
            first = min((t[2] for t in after), default=None)
            after = max(((t[0], t[3]) for t in after if t[2] == first), default=None)
            b, a = before and before[2], after and after[1]
            out.append((day, asset, b, a, None if a is None or not b else pytest.approx(a / b - 1)))
    return out


def test_returns_equal_a_plain_search(spark):
    dice = random.Random(5)
    ticks = [(n, dice.choice("ABC"), START + timedelta(minutes=dice.randrange(0, 4000, 5)), float(dice.randrange(0, 9))) for n in range(150)]
    ticks += ticks[:20] + [(900, "A", None, 1.0), (901, None, START, 1.0), (902, "A", START, float("nan")), (903, "D", START, None)]
    releases = [(date(2020, 1, 1) + timedelta(days=n), START + timedelta(minutes=dice.randrange(-300, 4500, 5))) for n in range(60)]
    assert returns(spark, ticks, releases) == searched(ticks, releases)
    assert returns(spark, ticks, releases, 0) == searched(ticks, releases, 0)


def test_tables_without_rows(spark):
    assert returns(spark, [], [(date(2020, 1, 1), START)]) == []
    assert returns(spark, [(1, "A", START, 1.0)], []) == []
