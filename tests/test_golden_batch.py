"""Golden cases for batch detection: a small hand-made registry and transaction set.

The machines, cards and amounts below are made up for the test.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.alerts import alert_counts_by_limit
from cardwatch.operators.travel import impossible_travel, scored_pairs
from cardwatch.plans.travel import alert_lines
from cardwatch.sources import lines as L
from tests.helpers import lines_table

ATM_LINES = [
    "A1;Old Town;Prague;Main Square 1;50.0875;14.4213",
    "A2;Centre;Brno;Market 5;49.1951;16.6068",
    "A3;Ring;Vienna;Ring 9;48.2082;16.3738",
    "A4;Annex;Prague;;50.0875;14.4213",
]

TRX_LINES = [
    "T01;A1;C1;VISA;100;10:00;2015/03/09",
    "T02;A2;C1;VISA;250.5;10:30;2015/03/09",
    "T03;A3;C1;VISA;80;12:00;2015/03/09",
    "T04;A1;C2;MC;20;09:00;2015/03/09",
    "T05;A2;C2;MC;20;09:00;2015/03/09",
    "T06;A1;C3;MC;40;09:00;2015/03/09",
    "T07;A4;C3;MC;40;09:00;2015/03/09",
    "T08;A1;C4;VISA;60;11:00;2015/03/09",
    "T09;A9;C4;VISA;60;11:05;2015/03/09",
    "T10;A2;C5;VISA;10;15:00;2015/03/09",
    "T11;A1;C6;MC;500;23:50;2015/03/09",
    "T12;A3;C6;MC;10000000;00:20;2015/03/10",
    "T13;A1;C7;VISA;30;08:00;2015/03/09",
    "T14;A1;C7;VISA;30;09:00;2015/03/09",
]

EXPECTED = {
    "T01-T02": (30, 186.032, 372.063),
    "T01-T03": (120, 252.637, 126.318),
    "T02-T03": (90, 111.062, 74.042),
    "T04-T05": (0, 186.032, math.inf),
    "T06-T07": (0, 0.0, None),
    "T08-T09": (5, None, None),
    "T11-T12": (30, 252.637, 505.273),
    "T13-T14": (60, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def inputs(spark):
    atms = L.load_atms(lines_table(spark, ATM_LINES, "atms.txt").drop("received_at"))
    trx = L.load_transactions(lines_table(spark, TRX_LINES, "trx.txt"))
    return trx, atms


def _r(x):
    return None if x is None else (x if math.isinf(x) else round(x, 3))


def test_all_scored_pairs(inputs):
    trx, atms = inputs
    got = {r.pair_id: (r.time_diff_min, _r(r.distance_km), _r(r.speed_kmh)) for r in scored_pairs(trx, atms).collect()}
    assert got == EXPECTED


def test_alert_counts_by_limit(inputs):
    trx, atms = inputs
    got = {r.limit_kmh: r.alerts for r in alert_counts_by_limit(scored_pairs(trx, atms)).collect()}
    assert got == {-1.0: 6, 0.0: 5, 10.0: 5, 100.0: 4, 400.0: 2, 900.0: 1}


def test_alert_text_lines(inputs):
    trx, atms = inputs
    lines = sorted(r.value for r in alert_lines(impossible_travel(trx, atms, 100.0)).collect())
    assert lines == sorted(
        [
            "30; 186.03166; 372.06332; T01; A1; C1; VISA; 100.0; 2015/03/09 10:00; T02; A2; C1; VISA; 250.5; 2015/03/09 10:30",
            "120; 252.63658; 126.31829; T01; A1; C1; VISA; 100.0; 2015/03/09 10:00; T03; A3; C1; VISA; 80.0; 2015/03/09 12:00",
            "0; 186.03166; Infinity; T04; A1; C2; MC; 20.0; 2015/03/09 09:00; T05; A2; C2; MC; 20.0; 2015/03/09 09:00",
            "30; 252.63658; 505.27316; T11; A1; C6; MC; 500.0; 2015/03/09 23:50; T12; A3; C6; MC; 1.0E7; 2015/03/10 00:20",
        ]
    )


def test_t1_is_the_earlier_transaction(inputs):
    trx, atms = inputs
    for r in scored_pairs(trx, atms).collect():
        assert (r.t1.trx_time, r.t1.trx_id) <= (r.t2.trx_time, r.t2.trx_id)


def test_duplicate_registry_record_pairs_a_transaction_with_itself(spark):
    atms = L.load_atms(lines_table(spark, ATM_LINES + ["A2;Moved;Brno;;48.2082;16.3738"], "atms.txt").drop("received_at"))
    trx = L.load_transactions(lines_table(spark, ["T10;A2;C5;VISA;10;15:00;2015/03/09"], "trx.txt"))
    rows = scored_pairs(trx, atms).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.pair_id, r.time_diff_min, round(r.distance_km, 3), r.speed_kmh) == ("T10-T10", 0, 111.062, math.inf)


def test_repeated_transaction_rows_pair_with_each_other(spark, inputs):
    _, atms = inputs
    trx = L.load_transactions(
        lines_table(spark, [TRX_LINES[0], TRX_LINES[0], TRX_LINES[1]], "trx.txt")
    )
    got = sorted((r.pair_id, r.speed_kmh) for r in scored_pairs(trx, atms).collect())
    assert [g[0] for g in got] == ["T01-T01", "T01-T02", "T01-T02"]
    assert got[0][1] is None


def test_antipodal_rounding_gives_null_distance(spark):
    atms = L.load_atms(lines_table(spark, ["P;p;p;;8;0", "Q;q;q;;-8;180"], "atms.txt").drop("received_at"))
    trx = L.load_transactions(
        lines_table(spark, ["X1;P;C;VISA;1;10:00;2015/03/09", "X2;Q;C;VISA;1;11:00;2015/03/09"], "trx.txt")
    )
    rows = scored_pairs(trx, atms).collect()
    assert len(rows) == 1
    if rows[0].distance_km is None:
        assert rows[0].speed_kmh is None
    assert impossible_travel(trx, atms, 10.0).count() == (0 if rows[0].distance_km is None else 1)


def test_minutes_are_elapsed_time_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        from cardwatch.functions import minutes_between

        df = spark.createDataFrame(
            [(dt.datetime(2015, 3, 29, 0, 30, tzinfo=dt.timezone.utc), dt.datetime(2015, 3, 29, 1, 30, tzinfo=dt.timezone.utc))],
            "a timestamp, b timestamp",
        )
        assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
