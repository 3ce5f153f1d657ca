"""Data-quality reports on the registry and the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import quality as Q
from cardwatch.operators.sketches import approx_distinct_cards_per_atm
from cardwatch.session import ensure_utc
from cardwatch.sources import read_table


def unknown_atm_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine ids used by transactions but absent from the registry."""
    ensure_utc(spark)
    return Q.unknown_atm_transactions(read_table(spark, data_dir, "card_trx"), read_table(spark, data_dir, "atm_sites"))


def conflicting_atm_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine ids held more than once in the registry."""
    return Q.conflicting_atm_records(read_table(spark, data_dir, "atm_sites"))


def duplicate_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids occurring more than once, split into repeats, re-sends and reuse."""
    ensure_utc(spark)
    return Q.duplicate_transactions(read_table(spark, data_dir, "card_trx"))


def atm_coordinate_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with missing, placeholder or out-of-range coordinates."""
    return Q.atm_coordinate_check(read_table(spark, data_dir, "atm_sites"))


def late_arrival_report_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early arrivals per transaction day."""
    ensure_utc(spark)
    return Q.late_arrival_report(read_table(spark, data_dir, "card_trx"))


def approx_distinct_cards_per_atm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: rows and an estimate of distinct cards with a small sketch per machine."""
    return approx_distinct_cards_per_atm(read_table(spark, data_dir, "card_trx"))
