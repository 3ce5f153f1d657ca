"""Counts per card and window. Cards and times are made up for the test."""

import datetime as dt
from collections import Counter

from cardwatch.streaming import windows as W

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(spark, times):
    return spark.createDataFrame([(c, BASE + dt.timedelta(seconds=s), True, True) for c, s in times], "card_id string, arrival_time timestamp, _first boolean, _new boolean")


def test_a_lone_row_is_not_repeated_for_each_of_its_windows(spark):
    rows = _rows(spark, [(f"C{k}", 40 * k) for k in range(100)])
    assert W.card_windows(rows, "arrival_time").count() <= 110  # each is in 37 or 38 windows


def test_ranges_hold_every_window_once(spark):
    """Rows of two cards over several periods, some of them close together."""
    times = [(f"C{k % 2}", (k * k * 37) % 70_000) for k in range(300)]
    want = Counter()
    for card, s in times:
        t = int(BASE.timestamp()) + s
        want.update((card, k) for k in range((t - 300) // 8 + 1, t // 8 + 1))
    found = W.card_windows(_rows(spark, times), "arrival_time").selectExpr("card_id", "explode(sequence(first, last)) k", "n").collect()
    assert len(found) == len(want) and {(r["card_id"], r["k"]): r["n"] for r in found} == dict(want)
