"""Parsing and validation of the delivered ``;``-separated text files.

Both layouts have no header and no quoting and are bound by position:

* transactions: ``id;atm;card;card type;amount;H:m;yyyy/M/d`` (time before date, extra fields ignored)
* machines:     ``id;name;town;address;latitude;longitude`` (extra fields ignored)

A line is split at every ``;`` and trailing empty fields are dropped. Text fields are kept verbatim
(an empty field stays ``''``). A file holding any malformed line is rejected whole, so no delivery is
loaded in part; the quarantine views list every bad line with its reason.

Inputs are line tables ``(file_name, line_no, value[, received_at])``; see ``read_text_lines`` for
building one from raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import is_number, lenient_timestamp, strict_timestamp
from cardwatch.functions.times import seconds_between

TRX_MIN_FIELDS = 7
ATM_MIN_FIELDS = 6


def split_fields(value: Column) -> Column:
    """Fields of a line: split at every ';' with trailing empty fields dropped."""
    return F.split(F.regexp_replace(value, r";+\z", ""), ";", -1)


def _field(fields: Column, pos: int) -> Column:
    return F.get(fields, pos - 1)


def transaction_line_checks(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Add ``fields``, the parsed ``amount`` and ``trx_time``, and ``reason`` (NULL when well-formed).

    ``reason`` is the first failing check: ``too_few_fields``, ``bad_amount`` or ``bad_time``.
    """
    fields = split_fields(F.col("value"))
    parse_time = lenient_timestamp if lenient else strict_timestamp
    out = lines.withColumn("_f", fields)
    out = out.withColumn("_t", parse_time(_field(F.col("_f"), 6), _field(F.col("_f"), 7)))
    reason = (
        F.when(F.size("_f") < TRX_MIN_FIELDS, F.lit("too_few_fields"))
        .when(~is_number(_field(F.col("_f"), 5)), F.lit("bad_amount"))
        .when(F.col("_t").isNull(), F.lit("bad_time"))
    )
    return out.withColumn("reason", reason)


def atm_line_checks(lines: DataFrame) -> DataFrame:
    """Add ``_f`` (the fields) and ``reason``: ``too_few_fields``, ``bad_latitude`` or ``bad_longitude``."""
    out = lines.withColumn("_f", split_fields(F.col("value")))
    reason = (
        F.when(F.size("_f") < ATM_MIN_FIELDS, F.lit("too_few_fields"))
        .when(~is_number(_field(F.col("_f"), 5)), F.lit("bad_latitude"))
        .when(~is_number(_field(F.col("_f"), 6)), F.lit("bad_longitude"))
    )
    return out.withColumn("reason", reason)


def rejected_files(checked: DataFrame) -> DataFrame:
    """One row per file holding a malformed line: ``file_name``, ``first_bad_line``, ``bad_lines``, ``first_bad_value``."""
    bad = checked.where(F.col("reason").isNotNull())
    return bad.groupBy("file_name").agg(
        F.min("line_no").alias("first_bad_line"),
        F.count(F.lit(1)).alias("bad_lines"),
        F.min_by("value", "line_no").alias("first_bad_value"),
        F.min_by("reason", "line_no").alias("first_bad_reason"),
    )


def _accepted(checked: DataFrame) -> DataFrame:
    """Rows of files without a malformed line: an anti-join against the reject list.

    No hint is given: adaptive execution sees the reject list's real size once it is computed and
    broadcasts it when it is small, and splits a skewed (very large) file's partition otherwise.
    """
    rejected = rejected_files(checked).select("file_name")
    return checked.join(rejected, "file_name", "left_anti")


def parse_transaction_lines(checked: DataFrame) -> DataFrame:
    """Typed transaction columns from checked lines (no filtering)."""
    f = F.col("_f")
    return checked.select(
        "file_name",
        "line_no",
        _field(f, 1).alias("trx_id"),
        _field(f, 2).alias("atm_id"),
        _field(f, 3).alias("card_id"),
        _field(f, 4).alias("card_type"),
        _field(f, 5).try_cast("double").alias("amount"),
        F.col("_t").alias("trx_time"),
        *[c for c in ("received_at",) if c in checked.columns],
    )


def load_transactions(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Typed transactions of every accepted file; a file with any malformed line yields nothing.

    With ``lenient=True`` impossible dates and times roll forward instead of being malformed.
    """
    typed = parse_transaction_lines(_accepted(transaction_line_checks(lines, lenient)))
    return typed.drop("received_at")


def load_atms(lines: DataFrame) -> DataFrame:
    """Typed machine records of every accepted registry file; repeats stay repeated."""
    accepted = _accepted(atm_line_checks(lines))
    f = F.col("_f")
    return accepted.select(
        "file_name",
        "line_no",
        _field(f, 1).alias("atm_id"),
        _field(f, 2).alias("name"),
        _field(f, 3).alias("town"),
        _field(f, 4).alias("address"),
        _field(f, 5).try_cast("double").alias("latitude"),
        _field(f, 6).try_cast("double").alias("longitude"),
    )


def validate_transaction_lines(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Quarantine view: every malformed transaction line with the first reason it fails."""
    checked = transaction_line_checks(lines, lenient)
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def validate_atm_lines(lines: DataFrame) -> DataFrame:
    """Quarantine view: every malformed registry line with the first reason it fails."""
    checked = atm_line_checks(lines)
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def transaction_file_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, malformed lines, first bad line, acceptance and receive span."""
    checked = transaction_line_checks(lines)
    bad = F.col("reason").isNotNull()
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("malformed"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        (F.count_if(bad) == 0).alias("accepted"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def file_delivery_lag(lines: DataFrame) -> DataFrame:
    """Per delivered file: its latest transaction, its last receipt and the whole seconds between them.

    Malformed lines have no transaction time but leave their file in; a file of such lines only has no lag.
    """
    checked = transaction_line_checks(lines)
    files = checked.groupBy("file_name").agg(
        F.max(F.when(F.col("reason").isNull(), F.col("_t"))).alias("latest_trx_time"),
        F.max("received_at").alias("last_received"),
    )
    return files.withColumn("lag_s", seconds_between(F.col("last_received"), F.col("latest_trx_time")))
