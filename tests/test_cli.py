"""The command line runs the batch jobs end to end."""

import os

from cardwatch import cli


def test_travel_command_writes_alerts(spark, data_root, tmp_dir):
    sf = f"{data_root}/sf0.001"
    out = f"{tmp_dir}/alerts"
    cli.main(["travel", "--atms", f"{sf}/atm_sites.parquet", "--transactions", f"{sf}/card_trx.parquet", "--out", out, "--limit", "100"])
    assert os.path.isdir(out)
    alerts = spark.read.parquet(out)
    assert alerts.columns == ["pair_id", "t1", "t2", "time_diff_min", "distance_km", "speed_kmh"]
    assert alerts.where("speed_kmh <= 100").count() == 0


def test_words_command_writes_both_counts(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/notes")
    with open(f"{tmp_dir}/notes/a.txt", "w") as f:
        f.write("red fox  red \n\n Red fox,\n   \nfox see\nsee see\n")
    cli.main(["words", "--text", f"{tmp_dir}/notes", "--out", f"{tmp_dir}/out"])
    words = {r.word: r["count"] for r in spark.read.parquet(f"{tmp_dir}/out/word_counts").collect()}
    assert words == {"": 3, "see": 3, "red": 2, "fox": 2, "Red": 1, "fox,": 1}
    chars = {r.ch: r["count"] for r in spark.read.parquet(f"{tmp_dir}/out/char_counts").collect()}
    assert chars == {"e": 3, "d": 1, "f": 1, "o": 1, "r": 1, "s": 1, "x": 1}


def test_travel_files_command_end_to_end(spark, tmp_dir):
    from tests.test_golden_batch import ATM_LINES, TRX_LINES

    os.makedirs(f"{tmp_dir}/atms")
    os.makedirs(f"{tmp_dir}/trx")
    with open(f"{tmp_dir}/atms/registry.txt", "w") as f:
        f.write("\n".join(ATM_LINES) + "\n")
    with open(f"{tmp_dir}/trx/day1.txt", "w") as f:
        f.write("\n".join(TRX_LINES) + "\n")
    # A second delivery holding a malformed line is rejected whole.
    with open(f"{tmp_dir}/trx/day2.txt", "w") as f:
        f.write("T90;A1;C1;VISA;5;10:10;2015/03/09\nnot a transaction\n")
    out = f"{tmp_dir}/lines"
    cli.main(["travel-files", "--atms", f"{tmp_dir}/atms", "--transactions", f"{tmp_dir}/trx", "--out", out, "--limit", "100"])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert len(lines) == 4
    assert lines[0].startswith("0; 186.03166; Infinity; T04; A1; C2; MC; 20.0; 2015/03/09 09:00")
    assert not any("T90" in line for line in lines)
