"""All-pairs of a card's transactions, and their scores.

Every two distinct enriched rows of one card form one pair: not only neighbours in time, and
repeated rows pair with each other. The pairs are produced by an equi-join on the card with a
residual ``left.row_id < right.row_id`` condition, so Catalyst plans one shuffle on the card and a
sort-merge join; no Cartesian product is involved.

A card's pair count is quadratic in its rows. Cards above ``block_rows`` rows are split into
``ceil(n / block_rows)`` blocks; every block pair ``(x, y)``, ``x <= y``, becomes its own join key,
so one very active card is spread over many tasks, each producing at most ``block_rows**2`` pairs,
instead of one task producing all ``n**2 / 2``. The hot-card list is found with a partial
aggregation of card counts and broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import haversine_km, implied_speed_kmh, minutes_between, pair_label
from cardwatch.operators.joins import bounded_count
from cardwatch.schemas import PAIR_COLUMNS, TRX_FIELDS

# Rows per block of a hot card: a block pair yields at most this many squared pairs in one task.
BLOCK_ROWS = 4096
# Largest hot-card list that is broadcast; a longer one is joined with a shuffle.
HOT_BROADCAST_MAX_ROWS = 1_000_000

# Order that decides which row of a pair is t1: earlier time, then id, then the other fields.
ORDER_FIELDS = ["trx_time", "trx_id", "atm_id", "card_id", "card_type", "amount", "latitude", "longitude"]


def pair_row(df: DataFrame) -> Column:
    """The struct a pair side carries; its field order is the pair orientation order (NULLs first)."""
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])


def _hot_cards(rows: DataFrame, key: str, block_rows: int) -> DataFrame | None:
    """Cards with more than ``block_rows`` rows and their block counts, or None when there are none.

    ``rows`` may be any DataFrame with one row per transaction (the raw table is cheapest: only the
    key column is read); the per-card counts are combined map-side before the shuffle.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > block_rows).select(
        key, F.ceil(F.col("_n") / F.lit(block_rows)).cast("int").alias("_nblk")
    )
    n_hot = bounded_count(hot, HOT_BROADCAST_MAX_ROWS)
    if n_hot == 0:
        return None
    return F.broadcast(hot) if n_hot <= HOT_BROADCAST_MAX_ROWS else hot


def card_pairs(
    rows: DataFrame,
    key: str = "card_id",
    block_rows: int = BLOCK_ROWS,
    extra: tuple[str, ...] = (),
    sizing: DataFrame | None = None,
    band_minutes: int | None = None,
    within_minutes: int | None = None,
) -> DataFrame:
    """Unordered pairs of distinct rows sharing ``key``, as columns ``a`` and ``b`` (a before b).

    ``t1`` and ``t2`` hold the printed transaction fields of both. They are put together once per row, before
    the join: a row has many pairs, and copying a finished struct is far cheaper than building one for each.

    ``rows`` must have ``row_id`` (unique per row) and the ``ORDER_FIELDS``. Each side is ranked by
    (the ``ORDER_FIELDS``, ``row_id``), a total order, and the join keeps ``left < right``: every unordered
    pair appears exactly once and already oriented, so no per-pair CASE is needed and any filter
    Catalyst pushes into the join condition stays cheap. ``extra`` names further columns carried
    along as ``a_<name>`` and ``b_<name>``. ``sizing`` is a cheaper DataFrame with the same key
    distribution (for example the raw transactions before enrichment) used to find hot keys.

    With ``band_minutes`` only pairs whose times lie in the same or neighbouring buckets of that
    width are formed (a superset of the pairs at most ``band_minutes`` apart): each left row is keyed
    by its bucket and each right row, never the earlier one, for its bucket and the one before.
    ``within_minutes`` leaves out pairs farther apart without buckets: every row is then shuffled once
    instead of three times, but all rows of a card are compared.
    """
    # compares like the ORDER_FIELDS: the time within the transaction is equal wherever it is reached
    order = F.struct("trx_time", F.struct(*TRX_FIELDS).alias("trx"), "latitude", "longitude", F.col("row_id").alias("i"))
    side = rows.select(
        F.col(key).alias("_k"),
        order.alias("_o"),
        *[F.col(c).alias(f"_x_{c}") for c in extra],
    )
    band_keys: list[str] = []
    if band_minutes:
        width = int(band_minutes) * 60_000_000
        side = side.withColumn("_tb", F.floor(F.unix_micros(F.col("_o.trx_time")) / F.lit(width)))
        band_keys = ["_tb"]
    hot = _hot_cards(sizing if sizing is not None else rows, key, block_rows)
    if hot is None:
        left, right = side, side
    else:
        # Hot cards: rows hash into _nblk blocks; a row in block x is copied to the key {x, j} of every
        # block j, so blocks x and y meet in one task. Both sides are the same rows, shuffled once.
        hot = hot.withColumnRenamed(key, "_k")
        blocked = (
            side.join(hot, "_k", "left")
            .withColumn("_nblk", F.coalesce(F.col("_nblk"), F.lit(1)))
            .withColumn("_blk", F.pmod(F.xxhash64(F.col("_o.i.t")), F.col("_nblk")).cast("int"))
            .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_nblk") - 1)))
            .withColumn("_bx", F.least("_blk", "_j"))
            .withColumn("_by", F.greatest("_blk", "_j"))
            .drop("_nblk", "_j")
        )
        left = right = blocked
        band_keys += ["_bx", "_by"]
    if band_minutes:
        right = right.withColumn("_tb", F.explode(F.array(F.col("_tb") - 1, F.col("_tb"))))
    left, right = left.alias("l"), right.alias("r")
    cond = (F.col("l._k") == F.col("r._k")) & (F.col("l._o") < F.col("r._o"))
    for k in band_keys:
        cond = cond & (F.col(f"l.{k}") == F.col(f"r.{k}"))
    if hot is not None:  # rows of one block share many keys and pair only at the block's own
        cond = cond & ((F.col("l._blk") != F.col("r._blk")) | (F.col("l._bx") == F.col("l._by")))
    if within_minutes:
        cond = cond & (minutes_between(F.col("l._o.trx_time"), F.col("r._o.trx_time")) <= within_minutes)
    joined = left.join(right, cond)
    cols = [_row_of("l._o").alias("a"), _row_of("r._o").alias("b"), F.col("l._o.trx").alias("t1"), F.col("r._o.trx").alias("t2")]
    for c in extra:
        cols += [F.col(f"l._x_{c}").alias(f"a_{c}"), F.col(f"r._x_{c}").alias(f"b_{c}")]
    return joined.select(*cols)


def _row_of(side: str) -> Column:
    """The ``pair_row`` of a side that holds its transaction as a struct."""
    return F.struct(*[F.col(f"{side}.trx.{c}" if c in TRX_FIELDS else f"{side}.{c}").alias(c) for c in ORDER_FIELDS])


def _trx_struct(side: str) -> Column:
    return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in TRX_FIELDS])


def score_pairs(pairs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``a``/``b`` pairs to the scored-pair layout.

    ``pair_id``, ``t1``/``t2`` (the six printed transaction fields), ``time_diff_min`` (whole
    elapsed minutes), ``distance_km`` (haversine, NULL without coordinates) and ``speed_kmh``
    (+Infinity for a positive distance in zero minutes, NULL when undefined). ``keep`` names extra
    columns of ``pairs`` to carry through.

    The metrics are computed once per pair in a projection and then passed through a generator
    (``inline``). Without it Catalyst pushes a later speed or distance filter into the join
    condition, expression by expression; join conditions get no common-subexpression elimination,
    so the distance formula would be evaluated several times per candidate pair. Only the metrics pass
    through it, and labels are written for the pairs that such a filter leaves.
    """
    minutes = minutes_between(F.col("a.trx_time"), F.col("b.trx_time"))
    km = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    t1, t2 = (F.col(t) if t in pairs.columns else _trx_struct(side) for t, side in (("t1", "a"), ("t2", "b")))
    measured = pairs.select(t1.alias("t1"), t2.alias("t2"), minutes.alias("_minutes"), km.alias("_km"), *[F.col(c) for c in keep])
    speed = implied_speed_kmh(F.col("_km"), F.col("_minutes"))
    metrics = F.struct(F.col("_minutes").alias("time_diff_min"), F.col("_km").alias("distance_km"), speed.alias("speed_kmh"))
    scored = measured.select("t1", "t2", *keep, F.inline(F.array(metrics)))
    return scored.withColumn("pair_id", pair_label(F.col("t1.trx_id"), F.col("t2.trx_id"))).select(*PAIR_COLUMNS, *keep)


def above_limit(scored: DataFrame, limit_kmh: float) -> DataFrame:
    """Pairs whose speed is strictly above the limit; NULL never passes, +Infinity always does."""
    return scored.where(F.col("speed_kmh") > F.lit(float(limit_kmh)))


def located(rows: DataFrame) -> DataFrame:
    """Rows with both coordinates. Pairs involving any other row have NULL speed and never alert,
    so dropping them before pairing is exact for every alert query and saves their pair work."""
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
