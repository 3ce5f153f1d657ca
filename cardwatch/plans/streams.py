"""Streaming reports over the stored tables: ``card_trx`` is replayed as a stream.

Each call runs its query to the end of the available input in a new folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``) and returns the written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import PAIR_COLUMNS
from cardwatch.session import ensure_utc, new_run_dir
from cardwatch.sources import read_table, table_path
from cardwatch.sources.lines import load_atms
from cardwatch.streaming import jobs as J
from cardwatch.streaming.velocity import run_card_velocity


def _setup(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame, str]:
    ensure_utc(spark)
    return table_path(data_dir, "card_trx"), read_table(spark, data_dir, "atm_sites"), new_run_dir(spark, name)


def stream_impossible_travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 300 s arrival window sliding by 8 s: every same-card pair above 10 km/h."""
    src, atms, out = _setup(spark, data_dir, "stream_impossible_travel")
    return J.run_stream_alerts(spark, src, atms, out)


def stream_tumbling_impossible_travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fixed 300 s arrival window: every same-card pair above 10 km/h."""
    src, atms, out = _setup(spark, data_dir, "stream_tumbling_impossible_travel")
    return J.run_tumbling_alerts(spark, src, atms, out)


def stream_event_time_impossible_travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 300 s transaction-time window sliding by 8 s, rows late by over an hour left out."""
    src, atms, out = _setup(spark, data_dir, "stream_event_time_impossible_travel")
    return J.run_event_time_alerts(spark, src, atms, out)


def stream_first_alerts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alerting pair of the sliding-window stream once, with its first window."""
    src, atms, out = _setup(spark, data_dir, "stream_first_alerts")
    return J.first_alerts(J.run_stream_alerts(spark, src, atms, out))


def stream_window_card_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding arrival window, the cards with at least two enriched rows."""
    src, atms, out = _setup(spark, data_dir, "stream_window_card_groups")
    return J.run_window_card_groups(spark, src, atms, out).drop("batch")


def stream_interval_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for same-card pairs that arrived within 300 s of each other, each once."""
    src, atms, out = _setup(spark, data_dir, "stream_interval_pairs")
    return J.run_interval_pairs(spark, src, atms, out)


def stream_window_alert_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding arrival window: rows, cards, pairs and alerts."""
    src, atms, out = _setup(spark, data_dir, "stream_window_alert_counts")
    return J.run_window_alert_counts(spark, src, atms, out)


def stream_alert_console_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's alerts printed as text lines on the console; returns the printed lines."""
    src, atms, out = _setup(spark, data_dir, "stream_alert_console")
    return J.run_alert_console(spark, src, atms, out).select("value")


def stream_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction line stream as typed rows stamped with their arrival."""
    ensure_utc(spark)
    out = new_run_dir(spark, "stream_transactions")
    return J.run_transaction_lines(spark, table_path(data_dir, "trx_file_lines"), out)


def live_socket_impossible_travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The socket job's pipeline replayed from the stored line tables (lines stamped on receipt)."""
    ensure_utc(spark)
    out = new_run_dir(spark, "live_socket_impossible_travel")
    atm_lines = read_table(spark, data_dir, "atm_file_lines")
    alerts = J.run_replayed_line_alerts(spark, table_path(data_dir, "trx_file_lines"), atm_lines, out)
    return alerts.select("window_start", "window_end", *PAIR_COLUMNS)


def stream_files_impossible_travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The round-the-clock feed of transaction files: alerts per sliding arrival window, bad lines set aside."""
    ensure_utc(spark)
    out = new_run_dir(spark, "stream_files_impossible_travel")
    atms = load_atms(read_table(spark, data_dir, "atm_file_lines"))
    alerts = J.run_file_alerts(spark, table_path(data_dir, "trx_feed_lines"), atms, out)
    return alerts.select("window_start", "window_end", *PAIR_COLUMNS)


def stream_card_velocity_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving transaction compared at once with the card's latest located one, above 10 km/h."""
    src, atms, out = _setup(spark, data_dir, "stream_card_velocity_state")
    return run_card_velocity(spark, src, atms, out)
