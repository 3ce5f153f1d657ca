"""Counts per card and window, and pairs of one card's rows that can share a window."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.joins import broadcast_if_small
from cardwatch.operators.pairs import BLOCK_ROWS, pair_row

# Defaults of the socket job: 2 s micro-batches, 300 s windows sliding by 4 batches.
BATCH_SECONDS = 2
WINDOW_SECONDS = 300
SLIDE_SECONDS = 4 * BATCH_SECONDS
# Rows of one card that lie within so many window lengths are handled by one task.
PERIOD_WINDOWS = 100


def registry_side(atms: DataFrame) -> DataFrame:
    """Registry columns the stream needs, with ``_site`` numbering the records of each machine id from 1.

    A transaction matching k records becomes k rows; the number tells them apart and lets per-window row
    counts count the transaction once. The registry is static and small, so the window below is cheap.
    """
    order = F.struct(*[F.col(c) for c in ("name", "town", "address", "latitude", "longitude")])
    w = Window.partitionBy("atm_id").orderBy(order)
    return atms.select("atm_id", "latitude", "longitude", F.row_number().over(w).alias("_site"))


def enrich_stream(trx: DataFrame, atms: DataFrame) -> DataFrame:
    """Stream-static left join of transactions to the registry; the registry is broadcast if small."""
    side = broadcast_if_small(registry_side(atms))
    joined = trx.join(side, "atm_id", "left")
    return joined.withColumn("_first", F.coalesce(F.col("_site") == 1, F.lit(True)))


def card_windows(rows: DataFrame, time_col: str, size_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Counts per card and window ``[k * slide, k * slide + size)``, which may overlap: ``card_id, first, last, n, trx, _new``.

    A row stands for all windows from ``first`` to ``last``, which hold the same rows of the card. ``n`` counts
    enriched rows, ``trx`` transactions once even when they matched several registry records, and ``_new`` tells
    whether a new row is among them.

    Rows are counted in panes, of which every window is a whole number. Most panes share no window with another
    one of their card, so their counts hold for a whole range of windows; only the others are added up window by
    window. A card's windows are dealt to tasks by periods, and rows near the end of one are also sent to the next,
    so that each task has all it needs for its windows.
    """
    pane_s = gcd(size_s, slide_s)
    period = PERIOD_WINDOWS * -(-size_s // slide_s)
    start = F.floor(F.unix_micros(time_col) / F.lit(pane_s * 1_000_000)) * pane_s
    spans = rows.select("card_id", "_first", "_new", F.ceil((start + pane_s - size_s) / slide_s).alias("from"), F.floor(start / slide_s).alias("to"))
    periods = F.sequence(F.floor(F.col("from") / period), F.floor(F.col("to") / period))
    dealt = spans.where(F.col("from") <= F.col("to")).withColumn("period", F.explode(periods)).repartition("card_id", "period")
    panes = dealt.groupBy("card_id", "period", "from", "to").agg(F.count("*").alias("n"), F.count_if("_first").alias("trx"), F.max("_new").alias("_new"))
    order = Window.partitionBy("card_id", "period").orderBy("from", "to")
    alone = (F.coalesce(F.lag("to").over(order) < F.col("from"), F.lit(True))) & (F.coalesce(F.lead("from").over(order) > F.col("to"), F.lit(True)))
    first, last = F.greatest("from", F.col("period") * period), F.least("to", F.col("period") * period + period - 1)
    ranges = F.when(F.col("alone"), F.array(F.struct(first.alias("first"), last.alias("last")))).otherwise(
        F.transform(F.sequence(first, last), lambda k: F.struct(k.alias("first"), k.alias("last")))
    )
    return (
        panes.withColumn("alone", alone)
        .select("card_id", "period", "n", "trx", "_new", F.inline(ranges))
        .groupBy("card_id", "period", "first", "last").agg(F.sum("n").alias("n"), F.sum("trx").alias("trx"), F.max("_new").alias("_new"))
        .drop("period")
    )


def _accompanied(rows: DataFrame, time_col: str, within_s: int) -> DataFrame:
    """``rows`` without most of those that have no other row of their card less than ``within_s`` seconds away.

    Neighbours are looked up within periods, so that a busy card is dealt to many tasks; rows at the edge of
    a period always stay.
    """
    within = within_s * 1_000_000
    period = F.lit(PERIOD_WINDOWS * within)
    timed = rows.withColumn("_t", F.unix_micros(time_col)).withColumn("_period", F.floor(F.col("_t") / period))
    order = Window.partitionBy("card_id", "_period").orderBy("_t")
    gap = F.least(F.col("_t") - F.lag("_t").over(order), F.lead("_t").over(order) - F.col("_t"))
    into = F.pmod("_t", period)
    kept = timed.withColumn("_gap", gap).where((F.col("_gap") < within) | (into < within) | (into >= period - within))
    return kept.select(rows.columns)


def near_pairs(rows: DataFrame, time_col: str, within_s: int, only_new: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of one card's rows whose times are less than ``within_s`` seconds apart: ``a, b, lo, hi``.

    ``a`` is the earlier transaction; ``lo`` and ``hi`` are the lesser and greater time of the pair in seconds.
    With ``only_new`` one of the two must be new, so that every pair is found by one batch only. Few rows have
    another one of their card so near, and the others are left out before the rest meet. Rows meet in
    buckets of ``within_s`` seconds: each in its own, the later ones also in the bucket before. The rows of
    a card that has more than ``block_rows`` in a bucket are dealt to as many tasks as they fill blocks.
    """
    busy = rows.groupBy("card_id", F.floor(F.unix_micros(time_col) / F.lit(within_s * 1_000_000)).alias("bucket")).count()
    busy = busy.where(F.col("count") > block_rows)
    rows, micros = _accompanied(rows, time_col, within_s), F.unix_micros(time_col)
    order = F.struct(pair_row(rows).alias("r"), F.struct("_id", "_site").alias("i"))
    side = rows.select("card_id", F.floor(micros / F.lit(within_s * 1_000_000)).alias("bucket"), micros.alias("t"), order.alias("o"), "_new")
    left, right = side, side.withColumn("bucket", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"))))
    busy = busy.select("card_id", "bucket", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    keys = ["bucket"]
    if not busy.isEmpty():
        busy, blocks = broadcast_if_small(busy), F.coalesce("blocks", F.lit(1))
        left = left.join(busy, ["card_id", "bucket"], "left").withColumn("block", F.pmod(F.xxhash64("o.i"), blocks).cast("int"))
        right = right.join(busy, ["card_id", "bucket"], "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        keys.append("block")
    left, right = left.alias("l"), right.alias("r")
    met = F.col("l.card_id").eqNullSafe(F.col("r.card_id"))
    for key in keys:
        met &= F.col(f"l.{key}") == F.col(f"r.{key}")
    met &= (F.struct("l.t", "l.o") < F.struct("r.t", "r.o")) & (F.col("r.t") - F.col("l.t") < within_s * 1_000_000)
    if only_new:
        met &= F.col("l._new") | F.col("r._new")
    in_order = F.col("l.o") < F.col("r.o")
    a, b = (F.when(in_order, F.col(f"{x}.o.r")).otherwise(F.col(f"{y}.o.r")) for x, y in ("lr", "rl"))
    return left.join(right, met).select(a.alias("a"), b.alias("b"), (F.col("l.t") / 1_000_000).alias("lo"), (F.col("r.t") / 1_000_000).alias("hi"))
