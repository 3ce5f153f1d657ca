"""Single-operator reports: each applies one building block to the stored tables.

They expose intermediate results the detection and text jobs are built from, for inspection and
for checking each step on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import code_points, lenient_timestamp, strict_timestamp
from cardwatch.functions.render import alert_text, transaction_text
from cardwatch.operators import words as W
from cardwatch.operators.enrich import identified_rows
from cardwatch.operators.pairs import card_pairs
from cardwatch.operators.travel import DEFAULT_LIMIT_KMH, impossible_travel
from cardwatch.schemas import TRX_FIELDS
from cardwatch.session import ensure_utc, new_run_dir
from cardwatch.sources import lines as L
from cardwatch.sources import read_table, table_path
from cardwatch.operators.joins import broadcast_if_small
from cardwatch.streaming import jobs as J
from cardwatch.streaming import sources as S


def card_transaction_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of one card's enriched rows, unscored: the card and both transactions, earlier first."""
    ensure_utc(spark)
    trx, atms = read_table(spark, data_dir, "card_trx"), read_table(spark, data_dir, "atm_sites")
    pairs = card_pairs(identified_rows(trx, atms), sizing=trx.select("card_id"))
    return pairs.select("t1.card_id", "t1", "t2")


def parse_transaction_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time and date fields of every delivered transaction line and the instants they give.

    ``trx_time`` is NULL unless the fields form a real date and time; ``lenient_time`` rolls
    impossible values forward.
    """
    ensure_utc(spark)
    lines = read_table(spark, data_dir, "trx_file_lines")
    f = L.split_fields(F.col("value"))
    fields = lines.select("file_name", "line_no", F.get(f, 5).alias("time_text"), F.get(f, 6).alias("date_text"))
    return fields.select(
        "*",
        strict_timestamp(F.col("time_text"), F.col("date_text")).alias("trx_time"),
        lenient_timestamp(F.col("time_text"), F.col("date_text")).alias("lenient_time"),
    )


def format_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction rendered as ``id;atm;card;type;amount;yyyy/MM/dd HH:mm``."""
    ensure_utc(spark)
    trx = read_table(spark, data_dir, "card_trx")
    return trx.select(transaction_text(F.struct(*[F.col(c) for c in TRX_FIELDS])).alias("value"))


def format_alert_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Every alert rendered with the default ';' separator (the file sink uses '; ')."""
    ensure_utc(spark)
    trx, atms = read_table(spark, data_dir, "card_trx"), read_table(spark, data_dir, "atm_sites")
    return impossible_travel(trx, atms, limit_kmh).select(alert_text(";"))


def tokenize_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence, with its file and line."""
    return W.tokens(read_table(spark, data_dir, "note_lines"), keep=("file_name", "line_no"))


def explode_chars_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per character occurrence of each distinct word of the text."""
    vocabulary = W.word_count(read_table(spark, data_dir, "note_lines")).select("word")
    return vocabulary.select("word", F.explode(code_points(F.col("word"))).alias("ch"))


def stream_enrich_with_atm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction stream joined to the static registry (stateless), written through a file sink."""
    ensure_utc(spark)
    out = new_run_dir(spark, "stream_enrich_with_atm")
    atms = read_table(spark, data_dir, "atm_sites")
    stream = S.transaction_stream(spark, table_path(data_dir, "card_trx"))
    registry = broadcast_if_small(atms.select("atm_id", "name", "town", "address", "latitude", "longitude"))
    enriched = stream.join(registry, "atm_id", "left").select(*stream.columns, "name", "town", "address", "latitude", "longitude")
    J.run_to_table(enriched, f"{out}/_checkpoint", f"{out}/stream")
    return spark.read.parquet(f"{out}/stream")
