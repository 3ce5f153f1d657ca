"""Writers: alert text folders, idempotent daily loads, and line numbering of raw files."""

import os

import pytest

from cardwatch.plans import travel
from cardwatch.sources import read_text_lines


def test_alert_text_refuses_an_existing_folder(spark, data_root, tmp_dir):
    out = f"{tmp_dir}/alerts"
    travel.run_write_alerts_text(spark, f"{data_root}/sf0.001", out)
    assert spark.read.text(out).count() == travel.impossible_travel_report(spark, f"{data_root}/sf0.001").count()
    with pytest.raises(Exception):
        travel.run_write_alerts_text(spark, f"{data_root}/sf0.001", out)


def test_daily_load_rerun_replaces_its_day(spark, data_root, tmp_dir):
    import datetime as dt

    sf, table = f"{data_root}/sf0.001", f"{tmp_dir}/alerts"
    first = travel.run_incremental_daily_alerts(spark, sf, table, dt.date(2024, 3, 15)).count()
    travel.run_incremental_daily_alerts(spark, sf, table, dt.date(2024, 3, 16))
    again = travel.run_incremental_daily_alerts(spark, sf, table, dt.date(2024, 3, 15)).count()
    assert first == again
    assert spark.read.parquet(table).select("arrival_day").distinct().count() == 2


def test_daily_increments_add_up_to_the_whole_history(spark, data_root):
    from functools import reduce

    from pyspark.sql import functions as F

    from cardwatch.functions import utc_date
    from cardwatch.operators.travel import impossible_travel
    from cardwatch.plans.travel import daily_increment
    from cardwatch.sources import read_table
    from tests.helpers import bag

    sf = f"{data_root}/sf0.001"
    trx, atms = read_table(spark, sf, "card_trx"), read_table(spark, sf, "atm_sites")
    days = [r.d for r in trx.select(utc_date(F.col("arrival_time")).alias("d")).distinct().collect()]
    parts = reduce(lambda a, b: a.unionByName(b), [daily_increment(trx, atms, d, 10.0) for d in days])
    assert bag(parts.drop("arrival_day").collect()) == bag(impossible_travel(trx, atms, 10.0).collect())


def test_raw_files_are_numbered_line_by_line(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/raw")
    with open(f"{tmp_dir}/raw/a.txt", "w") as f:
        f.write("\n".join(f"line {i}" for i in range(1, 20001)) + "\n")
    with open(f"{tmp_dir}/raw/b.txt", "w") as f:
        f.write("x\n\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_text_lines(spark, f"{tmp_dir}/raw").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.value) for r in rows if r.file_name.endswith("/raw/a.txt"))
    assert a == [(i, f"line {i}") for i in range(1, 20001)]
    assert sorted((r.line_no, r.value) for r in rows if r.file_name.endswith("/raw/b.txt")) == [(1, "x"), (2, ""), (3, "y")]
