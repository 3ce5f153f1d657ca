"""Sliding-window stream detection on a small replayed stream.

Machines, cards and arrival times are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.sources import lines as L
from cardwatch.streaming import jobs as J
from cardwatch.streaming import sources as S
from cardwatch.streaming.store import RowStore
from cardwatch.streaming.velocity import run_card_velocity
from cardwatch.streaming.windows import near_pairs
from tests.helpers import lines_table
from tests.test_golden_batch import ATM_LINES, TRX_LINES

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ARRIVALS = {"T01": 1, "T02": 5, "T04": 7, "T11": 15, "T05": 16, "T12": 17, "T03": 20}


def _stream_input(spark, path):
    trx = L.load_transactions(lines_table(spark, TRX_LINES, "trx.txt"))
    arrivals = spark.createDataFrame([(k, BASE + dt.timedelta(seconds=v)) for k, v in ARRIVALS.items()], "trx_id string, arrival_time timestamp")
    rows = trx.join(arrivals, "trx_id").select(*[f.name for f in schemas.CARD_TRX.fields])
    rows.write.parquet(path)
    atms = L.load_atms(lines_table(spark, ATM_LINES, "atms.txt").drop("received_at"))
    return atms


def test_sliding_windows_report_a_pair_once_per_shared_window(spark, tmp_dir):
    atms = _stream_input(spark, f"{tmp_dir}/in")
    out = J.run_sliding_alerts(spark, f"{tmp_dir}/in", atms, f"{tmp_dir}/out", limit_kmh=100.0, size_s=16, slide_s=8)
    got = sorted(
        (r.pair_id, int((r.window_start - BASE.replace(tzinfo=None)).total_seconds())) for r in out.collect()
    )
    assert got == [("T01-T02", -8), ("T01-T02", 0), ("T11-T12", 8)]


def _deliver(spark, rows, path, early, cut):
    t = F.col("arrival_time")
    rows.where(t < F.lit(cut) if early else t >= F.lit(cut)).write.parquet(path)


@pytest.mark.parametrize("early_first", [True, False])
def test_two_deliveries_give_the_output_of_one(spark, tmp_dir, early_first):
    atms = _stream_input(spark, f"{tmp_dir}/all")
    rows, cut = spark.read.parquet(f"{tmp_dir}/all"), BASE + dt.timedelta(seconds=16)
    kwargs = dict(limit_kmh=100.0, size_s=16, slide_s=8)

    def run():
        return sorted(map(tuple, J.run_sliding_alerts(spark, f"{tmp_dir}/src", atms, f"{tmp_dir}/out", **kwargs).collect()))

    _deliver(spark, rows, f"{tmp_dir}/src/part=0", early_first, cut)
    first = run()
    assert [r[2] for r in first] == (["T01-T02"] * 2 if early_first else [])  # reported before the rest arrives
    _deliver(spark, rows, f"{tmp_dir}/src/part=1", not early_first, cut)
    once = J.run_sliding_alerts(spark, f"{tmp_dir}/all", atms, f"{tmp_dir}/once", **kwargs)
    want = sorted(map(tuple, once.collect()))
    assert run() == want
    assert run() == want  # a restart without new input


def test_window_counts_are_corrected_by_later_rows(spark, tmp_dir):
    atms = _stream_input(spark, f"{tmp_dir}/all")
    rows, cut = spark.read.parquet(f"{tmp_dir}/all"), BASE + dt.timedelta(seconds=6)
    for k, early in enumerate((False, True)):
        _deliver(spark, rows, f"{tmp_dir}/src/part={k}", early, cut)
        found = J.run_window_alert_counts(spark, f"{tmp_dir}/src", atms, f"{tmp_dir}/out", 100.0, 16, 8)
    want = J.run_window_alert_counts(spark, f"{tmp_dir}/all", atms, f"{tmp_dir}/once", 100.0, 16, 8)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_all_alerts_of_a_batch_are_printed(spark, tmp_dir, monkeypatch):
    """More alerts than any table preview shows: cards that jump between two made-up machines."""
    atms = spark.createDataFrame([("A", "a", "t", "", 10.0, 10.0), ("B", "b", "t", "", 50.0, 50.0)], schemas.ATM_SITES)
    trx = [(f"T{c}{m}", m, f"C{c}", "VISA", 1.0, BASE, BASE) for c in range(40) for m in "AB"]
    spark.createDataFrame(trx, schemas.CARD_TRX).write.parquet(f"{tmp_dir}/in")
    printed = []
    monkeypatch.setattr(J, "print_lines", lambda lines: printed.extend(r["value"] for r in lines.collect()))
    lines = [r["value"] for r in J.run_alert_console(spark, f"{tmp_dir}/in", atms, f"{tmp_dir}/out").collect()]
    assert len(lines) > 1000 and sorted(lines) == sorted(printed)


def test_socket_lines_are_judged_and_bad_ones_kept(spark, tmp_dir):
    """The batch function of the socket job, as no server may run here."""
    atms = L.load_atms(lines_table(spark, ATM_LINES, "atms.txt").drop("received_at"))
    batch = S.typed_line_stream(lines_table(spark, [*TRX_LINES, "not a transaction"]))
    J.line_alert_writer(atms, f"{tmp_dir}/out", 100.0, 2, 304)(batch, 0)
    assert [r["value"] for r in spark.read.parquet(f"{tmp_dir}/out/quarantine").collect()] == ["not a transaction"]
    assert J.read_windowed(spark, f"{tmp_dir}/out").where("value like '%T01%T02%'").count() > 0


def test_lateness_is_exact(spark, tmp_dir):
    rows = [(0, BASE, BASE + dt.timedelta(seconds=s)) for s in (3599.5, 3600, 3600.5)]
    table = spark.createDataFrame(rows, "k int, trx_time timestamp, arrival_time timestamp")
    assert table.where(J.late_filter()).count() == 2


def test_interval_pairs_are_reported_once(spark, tmp_dir):
    atms = _stream_input(spark, f"{tmp_dir}/in")
    out = J.run_interval_pairs(spark, f"{tmp_dir}/in", atms, f"{tmp_dir}/out", limit_kmh=100.0, interval_s=16)
    assert sorted(r.pair_id for r in out.collect()) == ["T01-T02", "T04-T05", "T11-T12"]


def test_line_deliveries_are_reported_as_they_come(spark, tmp_dir):
    atms = L.load_atms(lines_table(spark, ATM_LINES, "atms.txt").drop("received_at"))
    lines = lines_table(spark, [*TRX_LINES, "not a transaction"])

    def run(name):
        return sorted(map(tuple, J.run_file_alerts(spark, f"{tmp_dir}/{name}", atms, f"{tmp_dir}/{name}-out", 100.0).collect()))

    lines.write.parquet(f"{tmp_dir}/all")
    want = run("all")
    later = F.col("line_no") > 3
    lines.where(later).write.parquet(f"{tmp_dir}/src/part=0")
    first = run("src")
    assert len(first) < len(want) and set(first) <= set(want)
    lines.where(~later).write.parquet(f"{tmp_dir}/src/part=1")
    assert run("src") == want
    assert run("src") == want  # a restart without new input
    assert [r["value"] for r in spark.read.parquet(f"{tmp_dir}/src-out/quarantine").collect()] == ["not a transaction"]


def test_card_state_lasts_across_deliveries(spark, tmp_dir):
    """One made-up card: A at 0, B at 10 minutes, then a late row of minute 5 and a row of minute 11."""
    atms = spark.createDataFrame([("A", "a", "t", "", 10.0, 10.0), ("B", "b", "t", "", 50.0, 50.0), ("N", "n", "t", "", None, 1.0)], schemas.ATM_SITES)

    def deliver(part, rows):
        table = [(i, atm, "C", None, None, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=a)) for i, atm, m, a in rows]
        spark.createDataFrame(table, schemas.CARD_TRX).coalesce(1).write.parquet(f"{tmp_dir}/in/part={part}")
        return sorted(r["pair_id"] for r in run_card_velocity(spark, f"{tmp_dir}/in", atms, f"{tmp_dir}/out").collect())

    assert deliver(0, [("T1", "A", 0, 0), ("T2", "B", 10, 10), ("T9", "N", 10, 10), ("T8", "X", 10, 10)]) == ["T1-T2"]
    assert deliver(1, [("T3", "A", 5, 20), ("T4", "A", 11, 21)]) == ["T1-T2", "T2-T4", "T3-T2"]


def test_a_busy_card_is_compared_in_many_tasks(spark, tmp_dir):
    """One made-up card that jumps between two machines every minute, delivered in two halves."""
    atms = spark.createDataFrame([("A", "a", "t", "", 10.0, 10.0), ("B", "b", "t", "", 50.0, 50.0)], schemas.ATM_SITES)
    rows = [(f"T{m:03}", "AB"[m % 2], "C", None, None, *[BASE + dt.timedelta(minutes=m)] * 2) for m in range(400)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for part in (0, 1):
            spark.createDataFrame(rows[200 * part : 200 * part + 200], schemas.CARD_TRX).write.parquet(f"{tmp_dir}/in/part={part}")
            found = run_card_velocity(spark, f"{tmp_dir}/in", atms, f"{tmp_dir}/out")
    finally:
        spark.conf.set(setting, before)
    assert sorted(r["pair_id"] for r in found.collect()) == [f"T{m:03}-T{m + 1:03}" for m in range(399)]
    assert found.select(F.input_file_name()).distinct().count() > 4


def test_the_work_of_a_batch_does_not_grow_with_the_history(spark, tmp_dir):
    """Made-up rows, a minute apart; a late one is matched with rows of its own time from the archive."""
    schema = "row int, arrival_time timestamp"

    def minutes(*times):
        return spark.createDataFrame([(m, BASE + dt.timedelta(minutes=m)) for m in times], schema)

    def near(path, history):
        store = RowStore(f"{tmp_dir}/{path}", "arrival_time", 300)
        for batch_id, start in enumerate(range(0, history, 50)):
            store.add(minutes(*range(start, start + 50)), batch_id).count()
        found = []
        for k in range(2):
            rows = store.add(minutes(history + k), history // 50 + k)
            found.append((rows.count(), len(rows.inputFiles())))
        late = store.add(minutes(3), history // 50 + 2).where("not _new and arrival_time < '2024-01-01 00:08:00'")
        return found[1], sorted(r["row"] for r in late.collect())

    (work, found), (work_later, found_later) = near("short", 100), near("long", 1000)
    assert work == work_later and work[0] <= 13
    assert found == found_later == list(range(8))


def test_a_replayed_batch_replaces_its_rows(spark, tmp_dir):
    rows = [spark.createDataFrame([(m, BASE + dt.timedelta(minutes=m)) for m in part], "row int, arrival_time timestamp") for part in (range(60), range(60, 90), [2, 95])]
    for again in (False, True):
        for batch_id in (0, 1, 2) if not again else (2,):
            found = RowStore(f"{tmp_dir}/rows", "arrival_time", 300).add(rows[batch_id], batch_id)
        near = sorted(r["row"] for r in found.collect() if r["row"] < 7 or r["row"] > 90)
        assert near == [0, 1, 2, 2, 3, 4, 5, 6, 95]


def test_a_busy_card_is_paired_in_blocks(spark):
    """One made-up card with many rows within a minute, half of them new."""
    rows = [(f"T{k:03}", "C", BASE + dt.timedelta(seconds=k % 97), (0, k), 1, k % 2 == 0) for k in range(200)]
    table = spark.createDataFrame(rows, "trx_id string, card_id string, arrival_time timestamp, _id struct<batch: long, row: long>, _site int, _new boolean")
    table = table.selectExpr("*", "arrival_time trx_time", "'A' atm_id", "'V' card_type", "1.0D amount", "1.0D latitude", "1.0D longitude")

    def pairs(block_rows):
        return sorted((r["a"]["trx_id"], r["b"]["trx_id"]) for r in near_pairs(table, "arrival_time", 30, block_rows=block_rows).collect())

    want = [(a[0], b[0]) for a in rows for b in rows if (a[2], a[0]) < (b[2], b[0]) and (b[2] - a[2]).total_seconds() < 30 and (a[5] or b[5])]
    assert pairs(7) == pairs(4096) == sorted(want)
