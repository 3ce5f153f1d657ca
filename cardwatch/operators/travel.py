"""Impossible-travel detection over a whole transaction history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import EARTH_RADIUS_KM, minutes_between
from cardwatch.operators.enrich import identified_rows
from cardwatch.operators.pairs import BLOCK_ROWS, ORDER_FIELDS, above_limit, card_pairs, located, pair_row, score_pairs

DEFAULT_LIMIT_KMH = 10.0

# No two points on the sphere are farther apart than half its circumference.
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM

# Time bands triple the rows that are shuffled, so a history must hold more than so many to be divided.
MIN_BANDS = 8


def alert_band_minutes(limit_kmh: float) -> int | None:
    """Largest whole-minute gap an alert above a positive ``limit_kmh`` can span, with a margin.

    ``speed > limit`` needs ``minutes < 60 * distance / limit`` and distance is at most half the
    Earth's circumference, so pairs farther apart in time can never alert.
    """
    if limit_kmh <= 0:
        return None
    return int(math.ceil(60.0 * MAX_DISTANCE_KM * (1 + 1e-6) / limit_kmh)) + 1


def scored_pairs(
    trx: DataFrame,
    atms: DataFrame,
    only_located: bool = False,
    block_rows: int = BLOCK_ROWS,
    extra: tuple[str, ...] = (),
    band_minutes: int | None = None,
    within_minutes: int | None = None,
) -> DataFrame:
    """Every pair of distinct enriched rows of one card, scored.

    ``only_located`` drops rows without coordinates before pairing; their pairs have NULL speed,
    so this is exact for anything that filters on speed and removes their share of the pair work.
    ``extra`` carries further transaction columns as ``a_<name>``/``b_<name>`` (t1's and t2's).
    ``band_minutes`` restricts pairing to neighbouring time buckets of that width (see
    ``card_pairs``); pairs farther apart are then not formed. ``within_minutes`` leaves them out by comparison.
    """
    rows = identified_rows(trx, atms)
    if only_located:
        rows = located(rows)
    pairs = card_pairs(rows, block_rows=block_rows, extra=extra, sizing=trx.select("card_id"), band_minutes=band_minutes, within_minutes=within_minutes)
    keep = tuple(f"{s}_{c}" for c in extra for s in ("a", "b"))
    return score_pairs(pairs, keep=keep)


def _spans_minutes(trx: DataFrame) -> float:
    """Minutes from the first to the last transaction."""
    first, last = trx.agg(F.min(F.unix_micros("trx_time")), F.max(F.unix_micros("trx_time"))).first()
    return 0 if first is None else (last - first) / 60_000_000


def impossible_travel(
    trx: DataFrame, atms: DataFrame, limit_kmh: float = DEFAULT_LIMIT_KMH, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Pairs of one card's transactions whose implied speed is strictly above ``limit_kmh``.

    For a positive limit only pairs within the longest gap that an alert can have are scored; the result
    is the same. In a history of more than ``MIN_BANDS`` such gaps they are formed within neighbouring time bands.
    """
    gap = alert_band_minutes(limit_kmh)
    apart = {"band_minutes": gap} if gap and _spans_minutes(trx) > MIN_BANDS * gap else {"within_minutes": gap}
    scored = scored_pairs(trx, atms, only_located=True, block_rows=block_rows, **apart)
    return above_limit(scored, limit_kmh)


def minute_band_pairs(trx: DataFrame, atms: DataFrame, same_place: bool) -> DataFrame:
    """Pairs of one card less than a minute apart (0 whole minutes), scored.

    A band join instead of all pairs: each row is keyed by (card, minute bucket) and its partner
    later side is repeated for the bucket before its own, so the work is linear in the rows plus the
    output, and a busy card is spread over its minutes. With ``same_place`` the two rows must also
    share exact coordinates (zero distance); otherwise rows without coordinates are dropped.
    """
    rows = located(identified_rows(trx, atms))
    bucket = F.floor(F.unix_micros("trx_time") / F.lit(60_000_000))
    side = rows.select(
        "card_id",
        "latitude",
        "longitude",
        bucket.alias("_m"),
        F.struct(pair_row(rows).alias("r"), F.col("row_id").alias("i")).alias("_o"),
    )
    right = side.withColumn("_m", F.explode(F.array(F.col("_m") - 1, F.col("_m"))))
    l, r = side.alias("l"), right.alias("r")
    keys = ["card_id", "_m"] + (["latitude", "longitude"] if same_place else [])
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
    cond.append(F.col("l._o") < F.col("r._o"))
    cond.append(minutes_between(F.col("l._o.r.trx_time"), F.col("r._o.r.trx_time")) == 0)
    pairs = l.join(r, _and(cond)).select(F.col("l._o.r").alias("a"), F.col("r._o.r").alias("b"))
    scored = score_pairs(pairs)
    if same_place:
        return scored.where(F.col("distance_km") == 0.0)
    return scored.where(F.col("distance_km") > 0.0)


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def adjacent_pairs(trx: DataFrame, atms: DataFrame) -> DataFrame:
    """Each enriched row paired with the card's next row in (time, id, other fields) order, scored."""
    rows = identified_rows(trx, atms)
    order = [F.col(c).asc_nulls_first() for c in ORDER_FIELDS if c != "card_id"]
    w = Window.partitionBy("card_id").orderBy(*order, F.col("row_id"))
    r = pair_row(rows)
    nxt = rows.select(r.alias("a"), F.lead(r).over(w).alias("b"))
    return score_pairs(nxt.where(F.col("b").isNotNull()))

