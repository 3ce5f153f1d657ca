"""Parsing and validation of the ';'-separated delivery files. Lines are made up for the test."""

import datetime as dt
import os

from cardwatch.sources import lines as L
from cardwatch.sources import read_text_lines
from tests.helpers import lines_table

UTC = dt.timezone.utc
GOOD = "T01;A1;C1;VISA;100;10:00;2015/03/09"


def _load(spark, lines, lenient=False):
    return L.load_transactions(lines_table(spark, lines, "trx.txt"), lenient).collect()


def test_extra_field_is_ignored_and_unpadded_time_accepted(spark):
    rows = _load(spark, ["T01;A1;C1;VISA;100;1:05;2015/3/9;extra"])
    assert len(rows) == 1
    assert rows[0].trx_time == dt.datetime(2015, 3, 9, 1, 5)


def test_empty_card_type_stays_empty(spark):
    rows = _load(spark, ["T01;A1;C1;;100;10:00;2015/03/09"])
    assert rows[0].card_type == ""


def test_any_malformed_line_rejects_the_whole_file(spark):
    bad_lines = [
        "T01;A1;C1;VISA;100;10:00",
        "",
        "id;atm;card;type;amount;time;date",
        "T01;A1;C1;VISA;1,5;10:00;2015/03/09",
        "T01;A1;C1;VISA;100;24:61;2015/02/30",
        "T01;A1;C1;VISA;100;10:00;",
        "just some free text",
    ]
    for bad in bad_lines:
        assert _load(spark, [GOOD, bad]) == [], bad


def test_reasons_in_order(spark):
    lines = [GOOD, "a;b;c", "T;A;C;V;1,5;10:00;2015/03/09", "T;A;C;V;1;24:61;2015/02/30", "T;A;C;V;1;10:00;2015/02/30", ""]
    got = {r.line_no: r.reason for r in L.validate_transaction_lines(lines_table(spark, lines)).collect()}
    assert got == {2: "too_few_fields", 3: "bad_amount", 4: "bad_time", 5: "bad_time", 6: "too_few_fields"}


def test_trailing_separator_drops_the_empty_field(spark):
    got = L.validate_transaction_lines(lines_table(spark, ["T;A;C;V;1;10:00;"])).collect()
    assert [r.reason for r in got] == ["too_few_fields"]


def test_lenient_dates_roll_forward(spark):
    rows = _load(spark, ["T01;A1;C1;VISA;100;24:61;2015/02/30"], lenient=True)
    assert rows[0].trx_time == dt.datetime(2015, 3, 3, 1, 1)


def test_lenient_agrees_with_strict_on_valid_lines(spark):
    lines = [GOOD, "T02;A2;C1;VISA;250.5;9:5;2015/3/9", "T03;A2;C1;;-20;23:59;2016/02/29"]
    assert _load(spark, lines) == _load(spark, lines, lenient=True)


def test_amount_spellings(spark):
    rows = _load(spark, ["T;A;C;V;1.0E7;10:00;2015/03/09", "T;A;C;V;-20;10:00;2015/03/09", "T;A;C;V;+2.5e-3;10:00;2015/03/09"])
    assert [r.amount for r in rows] == [1.0e7, -20.0, 0.0025]


def test_atm_lines_keep_quotes_spaces_and_empty_address(spark):
    lines = ['A1; "Old" Town ;Prague;;50.0875;14.4213', "A2;Centre;Brno;Market 5;49.1951;16.6068;extra"]
    rows = L.load_atms(lines_table(spark, lines, "atms.txt").drop("received_at")).collect()
    assert [(r.name, r.address) for r in rows] == [(' "Old" Town ', ""), ("Centre", "Market 5")]


def test_atm_reasons(spark):
    lines = ["A1;n;t;a;50.1;14.2", "A2;n;t;a;50,1;14.2", "A3;n;t;a;50.1;x", "A4;n;t;a;50.1", "atm_id;name;town;address;latitude;longitude"]
    table = lines_table(spark, lines, "atms.txt").drop("received_at")
    got = {r.line_no: r.reason for r in L.validate_atm_lines(table).collect()}
    assert got == {2: "bad_latitude", 3: "bad_longitude", 4: "too_few_fields", 5: "bad_latitude"}
    assert L.load_atms(table).count() == 0


def test_file_report(spark):
    a = lines_table(spark, [GOOD, GOOD], "a.txt")
    b = lines_table(spark, [GOOD, "x", GOOD, "y"], "b.txt")
    got = {r.file_name: (r.lines, r.malformed, r.first_bad_line, r.accepted) for r in L.transaction_file_report(a.union(b)).collect()}
    assert got == {"a.txt": (2, 0, None, True), "b.txt": (4, 2, 2, False)}


def test_a_carriage_return_is_part_of_the_last_field(spark):
    bad = lines_table(spark, ["T1;A1;C1;VISA;5;10:10;2015/03/09\r", "T2;A1;C1;VISA;5\r;10:10;2015/03/09"])
    assert [r["reason"] for r in L.validate_transaction_lines(bad).orderBy("line_no").collect()] == ["bad_time", "bad_amount"]
    assert L.load_transactions(bad, lenient=True).count() == 0
    assert L.load_atms(lines_table(spark, ["A1;n;t;a;1.0;2.0\r"]).drop("received_at")).count() == 0


def test_times_that_cannot_be_held_are_malformed_when_lenient(spark):
    odd = ["99999999999:00;2024/01/01", "10:00;2024/01/2000000000", "10:00;2024/2000000000/01", "10:00;999999999/1/1"]
    table = lines_table(spark, [f"T{k};A1;C1;VISA;5;{x}" for k, x in enumerate(odd)])
    assert [r["reason"] for r in L.validate_transaction_lines(table, lenient=True).collect()] == ["bad_time"] * 4


def test_files_of_one_name_in_two_folders_are_judged_apart(spark, tmp_dir):
    for folder, line in (("d1", "T1;A1;C1;VISA;5;10:10;2015/03/09"), ("d2", "not a transaction")):
        os.makedirs(f"{tmp_dir}/{folder}")
        with open(f"{tmp_dir}/{folder}/trx.txt", "w") as f:
            f.write(line + "\n")
    assert [r["trx_id"] for r in L.load_transactions(read_text_lines(spark, f"{tmp_dir}/*")).collect()] == ["T1"]
