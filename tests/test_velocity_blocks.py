"""What the velocity check carries from block to block. The rows are made up for the test."""

import datetime as dt

from cardwatch import schemas
from cardwatch.streaming.velocity import run_card_velocity

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_an_ordinary_card_is_one_block(spark, tmp_dir):
    atms = spark.createDataFrame([("A", "a", "t", "", 10.0, 10.0), ("B", "b", "t", "", 50.0, 50.0)], schemas.ATM_SITES)
    rows = [(f"T{h}", "AB"[h % 2], "C", None, None, *[BASE + dt.timedelta(hours=h)] * 2) for h in range(9)]
    spark.createDataFrame(rows, schemas.CARD_TRX).write.parquet(f"{tmp_dir}/in/part=0")
    found = run_card_velocity(spark, f"{tmp_dir}/in", atms, f"{tmp_dir}/out")
    assert sorted(r["pair_id"] for r in found.collect()) == [f"T{h}-T{h + 1}" for h in range(8)]
    assert spark.read.parquet(f"{tmp_dir}/out/blocks/0").count() == 1
