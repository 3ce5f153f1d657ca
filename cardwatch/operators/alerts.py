"""Rollups over scored pairs and alerts: per card, per machine, per route, per day, by limit, and cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import utc_date
from cardwatch.operators.joins import broadcast_if_small
from cardwatch.operators.pairs import located
from cardwatch.schemas import PAIR_COLUMNS
from cardwatch.session import shared_dir

# Limits (km/h) at which the whole history is counted when choosing a limit.
LIMIT_GRID_KMH = (-1.0, 0.0, 10.0, 100.0, 400.0, 900.0)


def card_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per card with an alert: alert count, fastest speed, first alert time (t2) and machines involved.

    One aggregation pass: the machine sets per card are bounded by the registry size.
    """
    machines = F.array_union(F.collect_set("t1.atm_id"), F.collect_set("t2.atm_id"))
    return alerts.groupBy(F.col("t1.card_id").alias("card_id")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.min("t2.trx_time").alias("first_alert_time"),
        F.size(machines).cast("long").alias("atms"),
    )


def atm_route_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts per unordered pair of machines (``atm_a <= atm_b``)."""
    a = F.least("t1.atm_id", "t2.atm_id")
    b = F.greatest("t1.atm_id", "t2.atm_id")
    return alerts.groupBy(a.alias("atm_a"), b.alias("atm_b")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("t1.card_id").alias("cards"),
        F.min("time_diff_min").alias("min_minutes"),
    )


def alert_route_daily_trend(alerts: DataFrame) -> DataFrame:
    """Alerts and cards per unordered pair of machines (``atm_a <= atm_b``) and UTC day of t2's time."""
    a = F.least("t1.atm_id", "t2.atm_id")
    b = F.greatest("t1.atm_id", "t2.atm_id")
    return alerts.groupBy(a.alias("atm_a"), b.alias("atm_b"), utc_date(F.col("t2.trx_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("t1.card_id").alias("cards")
    )


def atm_alert_involvement(alerts: DataFrame) -> DataFrame:
    """Per machine: alerts it takes part in (once per alert) and distinct cards of those alerts."""
    per_atm = alerts.select(
        F.explode(F.array_distinct(F.array("t1.atm_id", "t2.atm_id"))).alias("atm_id"),
        F.col("t1.card_id").alias("card_id"),
    )
    return per_atm.groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("card_id").alias("cards")
    )


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per UTC day of t2's time: alerts, distinct cards and alerts at infinite speed."""
    return alerts.groupBy(utc_date(F.col("t2.trx_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("t1.card_id").alias("cards"),
        F.count_if(F.col("speed_kmh") == F.lit(float("inf"))).alias("infinite"),
    )


def top_speed_alerts(alerts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` fastest alerts, ranked; ties by distance, pair id, then t1 and t2 field by field.

    ``orderBy().limit()`` is planned as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so no full sort of the alerts happens.
    """
    order = [
        F.col("speed_kmh").desc(),
        F.col("distance_km").desc(),
        F.col("pair_id").asc(),
        F.col("t1").asc(),
        F.col("t2").asc(),
    ]
    top = alerts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *PAIR_COLUMNS)


def alert_counts_by_limit(scored: DataFrame, limits: Sequence[float] = LIMIT_GRID_KMH) -> DataFrame:
    """Alert count at each limit, in a single pass over the pairs."""
    speed = F.col("speed_kmh")
    counts = scored.agg(
        *[F.count_if(speed.isNotNull() & (speed > F.lit(float(x)))).alias(f"c{i}") for i, x in enumerate(limits)]
    )
    rows = F.array(*[F.struct(F.lit(float(x)).alias("limit_kmh"), F.col(f"c{i}").alias("alerts")) for i, x in enumerate(limits)])
    return counts.select(F.inline(rows))


def alert_budget_limit(scored: DataFrame, budget: int = 1000) -> DataFrame:
    """Smallest limit ``L >= 0`` with at most ``budget`` alerts (``speed_kmh > L``), and that count.

    The ``budget + 1`` fastest positive speeds (+Infinity first) are taken with a bounded top-n;
    they decide the answer: 0 when all positive speeds fit, NULL when even the last of them is
    infinite (then the infinite pairs are counted in a second pass), otherwise the last of them,
    which is the ``(budget - I + 1)``-th largest finite speed for ``I`` infinite pairs.
    """
    speed = F.col("speed_kmh")
    inf = F.lit(float("inf"))
    b = int(budget)
    top = scored.where(speed > 0).select("speed_kmh").orderBy(speed.desc()).limit(b + 1)
    # The top-n holds at most budget + 1 rows, so one unpartitioned window over it is cheap.
    cut = F.min("speed_kmh").over(Window.partitionBy())
    summary = top.withColumn("_c", cut).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("speed_kmh").alias("_cut"),
        F.count_if(speed > F.col("_c")).alias("_above"),
    )
    all_inf = scored.where(speed == inf).agg(F.count(F.lit(1))).scalar()
    fits = F.col("_n") <= b
    over = F.col("_cut") == inf
    return summary.select(
        F.when(fits, F.lit(0.0)).when(over, F.lit(None).cast("double")).otherwise(F.col("_cut")).alias("limit_kmh"),
        F.when(fits, F.col("_n")).when(over, all_inf).otherwise(F.col("_above")).cast("long").alias("alerts"),
    )


def card_alert_incidents(alerts: DataFrame) -> DataFrame:
    """Alerts of one card whose times overlap, directly or through further alerts, as one incident.

    Overlaps are found among the distinct start times of a card's alerts, each with the latest end, so
    a card with very many alerts brings no more rows to its task than its history has minutes. The
    alerts are used twice and therefore checkpointed instead of paired again.
    """
    shared_dir(alerts.sparkSession)
    spans = alerts.select(
        F.col("t1.card_id").alias("card_id"),
        F.col("t1.trx_time").alias("start"),
        F.col("t2.trx_time").alias("end"),
        F.array("t1.trx_id", "t2.trx_id").alias("trx_ids"),
        F.array("t1.atm_id", "t2.atm_id").alias("atm_ids"),
        "speed_kmh",
    ).checkpoint()
    by_start = Window.partitionBy("card_id").orderBy("start")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start") > reach), F.col("start"))
    starts = (
        spans.groupBy("card_id", "start").agg(F.max("end").alias("end"))
        .withColumn("opens", opens)
        .select("card_id", "start", F.last("opens", ignorenulls=True).over(by_start).alias("incident_start"))
    )
    # Both sides of every alert, the second one marked so that alerts are counted once.
    sides = spans.join(starts, ["card_id", "start"]).select(
        "card_id", "incident_start", "end", "speed_kmh", F.posexplode(F.arrays_zip("trx_ids", "atm_ids")).alias("side", "used")
    )
    return sides.groupBy("card_id", "incident_start").agg(
        F.max("end").alias("incident_end"),
        F.count_if(F.col("side") == 0).alias("alerts"),
        F.count_distinct("used.trx_ids").alias("transactions"),
        F.count_distinct("used.atm_ids").alias("atms"),
        F.max("speed_kmh").alias("max_speed_kmh"),
    )


def atm_compromise_candidates(trx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per machine: cards used there, and those used there before the first transaction of their alerts.

    Transactions shrink to one row per machine and card before they meet the alerts.
    """
    onset = alerts.groupBy(F.col("t1.card_id").alias("card_id")).agg(F.min("t1.trx_time").alias("onset"))
    used = trx.groupBy("atm_id", "card_id").agg(F.min("trx_time").alias("first_use"))
    exposed = F.count_if(F.col("first_use") < F.col("onset"))
    return used.join(onset, "card_id", "left").groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("cards"), exposed.alias("exposed_cards"), (exposed / F.count(F.lit(1))).alias("share")
    )


def moved_machines(before: DataFrame, after: DataFrame) -> DataFrame:
    """``atm_id`` of the machines that two registries do not place at the same coordinates."""
    places = ["atm_id", "latitude", "longitude"]
    both = located(before).select(*places, F.lit(0).alias("side")).union(located(after).select(*places, F.lit(1).alias("side")))
    found = both.groupBy(*places).agg(F.min("side").alias("first"), F.max("side").alias("last"))
    return found.where(F.col("first") == F.col("last")).select("atm_id").distinct()


def alerts_at(alerts: DataFrame, machines: DataFrame) -> DataFrame:
    """The alerts with at least one transaction at one of ``machines``, a table of distinct ``atm_id``."""
    listed = broadcast_if_small(machines)
    for side in ("t1", "t2"):
        alerts = alerts.join(listed.withColumnRenamed("atm_id", f"_{side}"), F.col(f"{side}.atm_id") == F.col(f"_{side}"), "left")
    return alerts.where(F.col("_t1").isNotNull() | F.col("_t2").isNotNull()).drop("_t1", "_t2")


def alert_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Alerts that only one of two judgements of the same history holds: ``withdrawn`` or ``raised``.

    An alert is known by the contents of its two transactions; repeats count once.
    """
    both = old.select("t1", "t2", F.lit("withdrawn").alias("change")).unionByName(new.select("t1", "t2", F.lit("raised").alias("change")))
    found = both.groupBy("t1", "t2").agg(F.min("change").alias("change"), F.max("change").alias("other"))
    pair_id = F.concat_ws("-", "t1.trx_id", "t2.trx_id").alias("pair_id")
    return found.where(F.col("change") == F.col("other")).select("change", pair_id, "t1", "t2")
