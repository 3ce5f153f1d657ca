"""Loading, validating and reporting on the delivered text files.

The report functions read the stored line tables ``trx_file_lines`` and ``atm_file_lines``. The
``run_*`` entry points read raw text files instead (see ``read_text_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.travel import DEFAULT_LIMIT_KMH, impossible_travel
from cardwatch.plans.travel import alert_lines
from cardwatch.session import ensure_utc, new_run_dir
from cardwatch.sources import lines as L
from cardwatch.sources import read_table, read_text_lines, write_table, write_text_lines


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def load_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions of every delivered file without a malformed line."""
    return L.load_transactions(_lines(spark, data_dir, "trx_file_lines"))


def load_transactions_lenient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``load_transactions_report`` but rolling impossible dates and times forward."""
    return L.load_transactions(_lines(spark, data_dir, "trx_file_lines"), lenient=True)


def load_atms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed machine records of every registry file without a malformed line."""
    return L.load_atms(_lines(spark, data_dir, "atm_file_lines"))


def validate_transaction_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed transaction line with the first reason it fails."""
    return L.validate_transaction_lines(_lines(spark, data_dir, "trx_file_lines"))


def validate_atm_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed registry line with the first reason it fails."""
    return L.validate_atm_lines(_lines(spark, data_dir, "atm_file_lines"))


def transaction_file_report_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered transaction file: lines, malformed lines, first bad line, acceptance."""
    return L.transaction_file_report(_lines(spark, data_dir, "trx_file_lines"))


def file_delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file of the round-the-clock feed, how long after its latest transaction it was received."""
    return L.file_delivery_lag(_lines(spark, data_dir, "trx_feed_lines"))


def _typed_tables(spark: SparkSession, atm_lines: DataFrame, trx_lines: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load both layouts once into Parquet tables under ``work_dir`` and read them back.

    Detection then reads typed columns (and deterministic row positions) instead of re-parsing
    the text for every pass it makes, and the lineage of the text parsing is cut.
    """
    write_table(L.load_atms(atm_lines), f"{work_dir}/atms")
    write_table(L.load_transactions(trx_lines), f"{work_dir}/transactions")
    return spark.read.parquet(f"{work_dir}/atms"), spark.read.parquet(f"{work_dir}/transactions")


def impossible_travel_from_files_report(
    spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH
) -> DataFrame:
    """Alert text lines from the stored raw line tables: parse both layouts, detect, render."""
    atm_lines = _lines(spark, data_dir, "atm_file_lines")
    trx_lines = _lines(spark, data_dir, "trx_file_lines")
    atms, trx = _typed_tables(spark, atm_lines, trx_lines, new_run_dir(spark, "impossible_travel_from_files"))
    return alert_lines(impossible_travel(trx, atms, limit_kmh))


def run_load(
    spark: SparkSession, trx_path: str | None, atm_path: str | None, out_dir: str, lenient: bool = False
) -> dict[str, DataFrame]:
    """Load raw text files into typed tables under ``out_dir``, with reject and quarantine lists.

    Writes ``transactions``/``atms`` (typed rows of accepted files), ``rejected_*`` (each rejected
    file with its first malformed line) and ``quarantine_*`` (every malformed line with reason).
    """
    ensure_utc(spark)
    out: dict[str, DataFrame] = {}
    if trx_path:
        lines = read_text_lines(spark, trx_path)
        write_table(L.load_transactions(lines, lenient), f"{out_dir}/transactions")
        checked = L.transaction_line_checks(lines, lenient)
        write_table(L.rejected_files(checked), f"{out_dir}/rejected_transaction_files")
        write_table(L.validate_transaction_lines(lines, lenient), f"{out_dir}/quarantine_transaction_lines")
        out["transactions"] = spark.read.parquet(f"{out_dir}/transactions")
        out["rejected_transaction_files"] = spark.read.parquet(f"{out_dir}/rejected_transaction_files")
    if atm_path:
        lines = read_text_lines(spark, atm_path)
        write_table(L.load_atms(lines), f"{out_dir}/atms")
        write_table(L.rejected_files(L.atm_line_checks(lines)), f"{out_dir}/rejected_atm_files")
        write_table(L.validate_atm_lines(lines), f"{out_dir}/quarantine_atm_lines")
        out["atms"] = spark.read.parquet(f"{out_dir}/atms")
        out["rejected_atm_files"] = spark.read.parquet(f"{out_dir}/rejected_atm_files")
    return out


def run_impossible_travel_from_files(
    spark: SparkSession, atm_path: str, trx_path: str, out_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH
) -> DataFrame:
    """End to end from raw files: parse, reject bad files, detect, write alert lines to ``out_dir``.

    Returns the list of rejected files (both inputs) with their first malformed line. The output
    folder must not exist.
    """
    ensure_utc(spark)
    atm_lines = read_text_lines(spark, atm_path)
    trx_lines = read_text_lines(spark, trx_path)
    atms, trx = _typed_tables(spark, atm_lines, trx_lines, new_run_dir(spark, "impossible_travel_from_files"))
    write_text_lines(alert_lines(impossible_travel(trx, atms, limit_kmh)), out_dir)
    rejected_atm = L.rejected_files(L.atm_line_checks(atm_lines))
    rejected_trx = L.rejected_files(L.transaction_line_checks(trx_lines))
    return rejected_atm.unionByName(rejected_trx)
