"""Per-card views of the enriched history: gathered lists and pair-work counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.enrich import enrich_with_atm

_HISTORY_ORDER = ["trx_time", "trx_id", "atm_id", "card_type", "amount", "latitude", "longitude"]
_HISTORY_FIELDS = ["trx_id", "atm_id", "card_type", "amount", "trx_time", "latitude", "longitude"]


def group_by_card(trx: DataFrame, atms: DataFrame) -> DataFrame:
    """One row per card: its enriched rows, repeats kept, as a list ordered by time, id and the rest.

    The list is sorted by a struct whose fields follow the ordering (NULLs first), then reshaped
    to the published field order. A card's whole history lands in one row by definition, so this
    view suits per-card inspection rather than bulk pairing (which ``card_pairs`` does by join).
    """
    rows = enrich_with_atm(trx, atms)
    key = F.struct(*[F.col(c) for c in _HISTORY_ORDER])
    # Row lists shrink nothing when combined map-side; hash rows on the card first and build each list once.
    grouped = rows.repartition("card_id").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(key)).alias("_h")
    )
    reshaped = F.transform("_h", lambda x: F.struct(*[x[c].alias(c) for c in _HISTORY_FIELDS]))
    return grouped.select("card_id", "n", reshaped.alias("transactions"))


def card_row_counts(trx: DataFrame, atms: DataFrame) -> DataFrame:
    """Per card: ``n`` enriched rows and ``located`` rows having both coordinates."""
    rows = enrich_with_atm(trx, atms)
    has_xy = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(has_xy).alias("located"))


def multi_transaction_cards(trx: DataFrame, atms: DataFrame) -> DataFrame:
    """Cards with at least two enriched rows, the only ones that can form pairs."""
    return card_row_counts(trx, atms).where(F.col("n") >= 2).select("card_id", "n")


def _choose2(c: str):
    return (F.col(c) * (F.col(c) - 1) / 2).cast("long")


def card_pair_load(trx: DataFrame, atms: DataFrame) -> DataFrame:
    """Per card: rows, pairs ``n(n-1)/2``, located rows and pairs that can be scored."""
    counts = card_row_counts(trx, atms)
    return counts.select(
        "card_id", "n", _choose2("n").alias("pairs"), "located", _choose2("located").alias("scorable_pairs")
    )
