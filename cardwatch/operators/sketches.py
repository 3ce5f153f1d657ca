"""Bounded-memory estimates: heavy-hitter words, distinct counts and speed quantiles.

* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``), which are exact in
  their list and set modes for small cardinalities and have relative standard error
  ``1.04 / sqrt(2**lg_k)`` beyond.
* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``, whose rank error is at most
  ``n / accuracy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPEED_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def heavy_hitter_words(words: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Words with count at least ``support * N``, with upper-bound estimates.

    Every word with ``c >= support * N`` is returned, none with ``c < (support - error) * N``, and
    ``c <= est_count <= c + error * N``. ``words`` must have a ``word`` column.
    """
    tracked = math.ceil(3.5 / error)  # a sketch that tracks m items errs by at most 3.5 / m of all
    top = words.agg(F.expr(f"approx_top_k(word, {tracked}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = top.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.lit(float(support)) * F.col("n"))
    return found.select(F.col("t.item").alias("word"), F.col("t.count").alias("est_count"))


def distinct_estimate(col: str, lg_k: int = 16):
    """Aggregate expression estimating the number of distinct values of ``col``."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))).cast("long")


def approx_distinct_cards_per_atm(trx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per machine: exact row count and an estimate of its distinct cards (small sketch per machine)."""
    return trx.groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("trx_rows"), distinct_estimate("card_id", lg_k).alias("est_cards")
    )


def speed_quantiles(scored: DataFrame, quantiles: Sequence[float] = SPEED_QUANTILES, accuracy: int = 20_000) -> DataFrame:
    """Approximate quantiles of the finite speeds, with the exact count of finite speeds."""
    speed = F.col("speed_kmh")
    finite = scored.where(speed.isNotNull() & (speed != F.lit(float("inf")))).select("speed_kmh")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = finite.agg(
        F.percentile_approx("speed_kmh", qs, accuracy).alias("v"), F.count(F.lit(1)).alias("pairs")
    )
    exploded = agg.select(F.posexplode("v").alias("i", "speed_kmh"), "pairs")
    return exploded.select(F.element_at(qs, F.col("i") + 1).alias("q"), "speed_kmh", "pairs")
