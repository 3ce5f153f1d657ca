"""Rows without another one of their card nearby. Cards and times are made up for the test."""

import datetime as dt

from cardwatch.streaming.windows import _accompanied

BASE = dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc)


def test_lone_rows_are_left_out_before_pairing(spark):
    rows = [("A", 0), ("A", 299), ("A", 700), ("B", 100), ("C", 0), ("C", 300), (None, 5), (None, 9)]
    table = spark.createDataFrame([(c, BASE + dt.timedelta(seconds=s), s) for c, s in rows], "card_id string, arrival_time timestamp, s int")
    kept = _accompanied(table, "arrival_time", 300).collect()
    assert sorted((r["card_id"] or "", r["s"]) for r in kept) == [("", 5), ("", 9), ("A", 0), ("A", 299)]
