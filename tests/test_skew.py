"""A card holding a third of all rows is split into blocks and still yields every pair once.

The transactions are generated for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators.enrich import identified_rows
from cardwatch.operators.pairs import card_pairs, score_pairs
from cardwatch.operators.travel import impossible_travel
from cardwatch.plans.operators import card_transaction_pairs_report
from tests.helpers import bag

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _frames(spark, tmp_dir):
    hot = [(f"H{i:05d}", f"A{i % 3}", "CHOT", "VISA", 1.0, BASE + dt.timedelta(minutes=i % 500), BASE) for i in range(1200)]
    # One exact repeat on the hot card, plus cool cards with few rows each.
    hot.append(hot[7])
    cool = [(f"T{i:05d}", f"A{i % 3}", f"C{i % 800}", "MC", 2.0, BASE + dt.timedelta(minutes=i), BASE) for i in range(2400)]
    spark.createDataFrame(hot + cool, schemas.CARD_TRX).write.parquet(f"{tmp_dir}/trx")
    atms = spark.createDataFrame(
        [("A0", "a", "t", "", 50.0, 14.0), ("A1", "b", "t", "", 49.0, 16.0), ("A2", "c", "t", "", 48.0, 16.0)], schemas.ATM_SITES
    )
    return spark.read.schema(schemas.CARD_TRX).parquet(f"{tmp_dir}/trx"), atms


def test_hot_card_blocks_give_every_pair_once(spark, tmp_dir):
    trx, atms = _frames(spark, tmp_dir)
    rows = identified_rows(trx, atms)
    blocked = card_pairs(rows, block_rows=200, sizing=trx.select("card_id"))
    plan = blocked._jdf.queryExecution().executedPlan().toString()
    assert "_bx" in plan and "_by" in plan
    per_card = blocked.groupBy("a.card_id").count()
    got = {r.card_id: r["count"] for r in per_card.collect()}
    n_hot = 1201
    assert got["CHOT"] == n_hot * (n_hot - 1) // 2
    plain = score_pairs(card_pairs(rows, block_rows=10**9)).where(F.col("t1.card_id") == "CHOT")
    split = score_pairs(blocked).where(F.col("t1.card_id") == "CHOT")
    assert bag(split.select("pair_id", "time_diff_min", "distance_km").collect()) == bag(
        plain.select("pair_id", "time_diff_min", "distance_km").collect()
    )


def test_time_bands_keep_every_alert_of_a_long_history(spark, tmp_dir):
    """Over three generated years, banded pairing gives exactly the all-pairs alerts."""
    import random

    from cardwatch.operators.pairs import above_limit
    from cardwatch.operators.travel import impossible_travel, scored_pairs

    rnd = random.Random(7)
    atm_rows = [(f"A{i}", "n", "t", "", rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(30)]
    atm_rows.append(("P", "far", "t", "", 0.0, 0.0))
    trx_rows = []
    for i in range(1500):
        minute = rnd.randrange(0, 3 * 365 * 24 * 60)
        trx_rows.append(
            (f"T{i}", f"A{rnd.randrange(31)}" if i % 50 else "P", f"C{rnd.randrange(6)}", "VISA", 1.0,
             BASE + dt.timedelta(minutes=minute), BASE + dt.timedelta(minutes=minute + 1))
        )
    spark.createDataFrame(trx_rows, schemas.CARD_TRX).write.parquet(f"{tmp_dir}/trx")
    trx = spark.read.schema(schemas.CARD_TRX).parquet(f"{tmp_dir}/trx")
    atms = spark.createDataFrame(atm_rows, schemas.ATM_SITES)
    for limit in (10.0, 100.0):
        banded = impossible_travel(trx, atms, limit)
        plan = banded._jdf.queryExecution().executedPlan().toString()
        assert "_tb" in plan
        everything = above_limit(scored_pairs(trx, atms, only_located=True), limit)
        assert bag(banded.collect()) == bag(everything.collect())


def test_a_short_history_is_not_repeated_for_time_bands(spark, tmp_dir):
    """A made-up card used twice, once within the longest gap of an alert and once beyond it."""
    atms = spark.createDataFrame([("A", "a", "t", "", 10.0, 10.0), ("B", "b", "t", "", 50.0, 50.0)], schemas.ATM_SITES)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"T{d}", atm, "C", None, None, base + dt.timedelta(days=d), base) for d, atm in ((0, "A"), (1, "B"), (30, "A"))]
    spark.createDataFrame(rows, schemas.CARD_TRX).write.parquet(f"{tmp_dir}/trx")
    alerts = impossible_travel(spark.read.parquet(f"{tmp_dir}/trx"), atms, 100.0)
    assert [r["pair_id"] for r in alerts.collect()] == ["T0-T1"]
    assert "explode" not in alerts._jdf.queryExecution().optimizedPlan().toString()


def _above_join(df):
    return df._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]


def test_transactions_of_scored_pairs_are_put_together_before_the_join(spark, tmp_dir):
    """A row has many pairs, and each of them only copies the finished struct."""
    trx, atms = _frames(spark, tmp_dir)
    pairs = card_pairs(identified_rows(trx, atms), sizing=trx.select("card_id"))
    assert "struct(trx_id" not in _above_join(score_pairs(pairs))


def test_transactions_of_unscored_pairs_are_put_together_before_the_join(spark, tmp_dir):
    for name, table in zip(("card_trx", "atm_sites"), _frames(spark, tmp_dir)):
        table.write.parquet(f"{tmp_dir}/{name}.parquet")
    assert "struct(trx_id" not in _above_join(card_transaction_pairs_report(spark, tmp_dir))
