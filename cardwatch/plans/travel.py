"""Impossible-travel reports over the whole transaction history.

Inputs are the transaction table ``card_trx`` and the machine registry ``atm_sites``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import utc_date
from cardwatch.functions.render import alert_text
from cardwatch.operators import alerts as A
from cardwatch.operators import cards as C
from cardwatch.operators.enrich import enrich_with_atm, identified_rows
from cardwatch.operators.pairs import above_limit, located, pair_row, score_pairs
from cardwatch.operators.sketches import speed_quantiles
from cardwatch.operators.travel import (
    DEFAULT_LIMIT_KMH,
    alert_band_minutes,
    adjacent_pairs,
    impossible_travel,
    minute_band_pairs,
    scored_pairs,
)
from cardwatch.session import ensure_utc
from cardwatch.sources import read_table, write_table, write_text_lines
from cardwatch.sources.lines import load_atms

# Speed limit of the usage example, used by the suspicious-pair report.
EXAMPLE_LIMIT_KMH = 100.0


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, data_dir, "card_trx"), read_table(spark, data_dir, "atm_sites")


def impossible_travel_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Every same-card pair whose implied speed exceeds ``limit_kmh``, over the whole history."""
    trx, atms = _inputs(spark, data_dir)
    return impossible_travel(trx, atms, limit_kmh)


def run_impossible_travel(
    spark: SparkSession, atm_path: str, trx_path: str, out_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH
) -> DataFrame:
    """Batch job: read both tables with their declared schemas, write the alerts to ``out_dir``.

    The alerts are written as a Parquet table (nested ``t1``/``t2`` kept); the folder must not exist.
    """
    ensure_utc(spark)
    trx = spark.read.schema(schemas.CARD_TRX).parquet(trx_path)
    atms = spark.read.schema(schemas.ATM_SITES).parquet(atm_path)
    alerts = impossible_travel(trx, atms, limit_kmh)
    write_table(alerts, out_dir)
    return spark.read.parquet(out_dir)


def score_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of one card's enriched rows with minutes, distance and speed; no limit."""
    trx, atms = _inputs(spark, data_dir)
    return scored_pairs(trx, atms)


def run_score_pairs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all scored pairs as a Parquet table at ``out_dir`` (which must not exist)."""
    write_table(score_pairs_report(spark, data_dir), out_dir)
    return spark.read.parquet(out_dir)


def filter_suspicious_pairs_report(spark: SparkSession, data_dir: str, limit_kmh: float = EXAMPLE_LIMIT_KMH) -> DataFrame:
    """Scored pairs strictly above 100 km/h (the usage example's limit)."""
    trx, atms = _inputs(spark, data_dir)
    return impossible_travel(trx, atms, limit_kmh)


def enrich_with_atm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their machine record attached; unknown machines kept with NULLs."""
    trx, atms = _inputs(spark, data_dir)
    return enrich_with_atm(trx, atms)


def group_by_card_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's enriched history as one ordered list."""
    trx, atms = _inputs(spark, data_dir)
    return C.group_by_card(trx, atms)


def multi_transaction_cards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with at least two enriched rows."""
    trx, atms = _inputs(spark, data_dir)
    return C.multi_transaction_cards(trx, atms)


def card_pair_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: rows, pairs, located rows and scorable pairs."""
    trx, atms = _inputs(spark, data_dir)
    return C.card_pair_load(trx, atms)


def alert_counts_by_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts at -1, 0, 10, 100, 400 and 900 km/h over the whole history."""
    trx, atms = _inputs(spark, data_dir)
    # Pairs without coordinates have NULL speed and count at no limit.
    return A.alert_counts_by_limit(scored_pairs(trx, atms, only_located=True))


def alert_lines(alerts: DataFrame) -> DataFrame:
    """Alerts rendered as '; '-separated text lines."""
    return alerts.select(alert_text())


def write_alerts_text_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """The alert text lines the batch job writes, at ``limit_kmh``."""
    trx, atms = _inputs(spark, data_dir)
    return alert_lines(impossible_travel(trx, atms, limit_kmh))


def run_write_alerts_text(spark: SparkSession, data_dir: str, out_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> None:
    """Write the alert lines to a new text folder; fails without writing if it exists."""
    write_text_lines(write_alerts_text_report(spark, data_dir, limit_kmh), out_dir)


def _alerts(spark: SparkSession, data_dir: str, limit_kmh: float) -> DataFrame:
    trx, atms = _inputs(spark, data_dir)
    return impossible_travel(trx, atms, limit_kmh)


def card_alert_summary_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Per card: alerts, fastest speed, first alert time and machines involved."""
    return A.card_alert_summary(_alerts(spark, data_dir, limit_kmh))


def atm_route_alerts_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Alerts per unordered pair of machines."""
    return A.atm_route_alerts(_alerts(spark, data_dir, limit_kmh))


def alert_route_daily_trend_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Alerts per unordered pair of machines and UTC day, to see whether a skimming route grows."""
    return A.alert_route_daily_trend(_alerts(spark, data_dir, limit_kmh))


def card_alert_incidents_report(spark: SparkSession, data_dir: str, limit_kmh: float = EXAMPLE_LIMIT_KMH) -> DataFrame:
    """Each card's overlapping alerts merged into incidents, one case for a reviewer instead of many pairs."""
    return A.card_alert_incidents(_alerts(spark, data_dir, limit_kmh))


def atm_compromise_candidates_report(spark: SparkSession, data_dir: str, limit_kmh: float = EXAMPLE_LIMIT_KMH) -> DataFrame:
    """Per machine, the share of its cards that raised alerts after being used there: where cards may be copied."""
    trx, atms = _inputs(spark, data_dir)
    return A.atm_compromise_candidates(trx, impossible_travel(trx, atms, limit_kmh))


def registry_update_alert_changes_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Alerts that the current registry raises or withdraws, compared with the registry files delivered before."""
    trx, atms = _inputs(spark, data_dir)
    before = load_atms(read_table(spark, data_dir, "atm_file_lines"))
    # An alert between machines that stayed in place is in both judgements.
    moved = A.moved_machines(before, atms)
    old, new = (A.alerts_at(impossible_travel(trx, registry, limit_kmh), moved) for registry in (before, atms))
    return A.alert_changes(old, new)


def atm_alert_involvement_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Alerts each machine takes part in."""
    return A.atm_alert_involvement(_alerts(spark, data_dir, limit_kmh))


def daily_alert_counts_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Alerts, cards and infinite-speed alerts per UTC day."""
    return A.daily_alert_counts(_alerts(spark, data_dir, limit_kmh))


def top_speed_alerts_report(
    spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH, n: int = 100
) -> DataFrame:
    """The ``n`` fastest alerts, ranked."""
    return A.top_speed_alerts(_alerts(spark, data_dir, limit_kmh), n)


def same_minute_distant_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs on one card at two different places within the same whole minute (infinite speed)."""
    trx, atms = _inputs(spark, data_dir)
    return minute_band_pairs(trx, atms, same_place=False)


def unscorable_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose speed is undefined, by cause, with the cards affected.

    ``unknown_location`` pairs are counted per card from row counts (all pairs minus pairs of
    located rows), without forming them; ``same_time_same_place`` pairs come from the minute band
    join with equal coordinates.
    """
    trx, atms = _inputs(spark, data_dir)
    counts = C.card_row_counts(trx, atms)
    unknown = (F.col("n") * (F.col("n") - 1) - F.col("located") * (F.col("located") - 1)) / 2
    unknown_row = counts.select(unknown.cast("long").alias("p")).agg(
        F.lit("unknown_location").alias("reason"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("pairs"),
        F.count_if(F.col("p") > 0).alias("cards"),
    )
    same = minute_band_pairs(trx, atms, same_place=True)
    same_row = same.agg(
        F.lit("same_time_same_place").alias("reason"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("t1.card_id").alias("cards"),
    )
    return unknown_row.unionByName(same_row)


def adjacent_pair_alerts_report(spark: SparkSession, data_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Each row compared with the card's next row only, above the limit."""
    trx, atms = _inputs(spark, data_dir)
    return above_limit(adjacent_pairs(trx, atms), limit_kmh)


DEFAULT_DAY = dt.date(2024, 3, 15)


def incremental_daily_alerts_report(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY, limit_kmh: float = DEFAULT_LIMIT_KMH
) -> DataFrame:
    """Alerts completed by rows that arrived on ``day``, against all history that arrived before it.

    Only the day's rows are paired: each is joined with the card's rows that arrived before the
    end of the day. A pair of two rows of the day is kept once, by row identity. The union over
    all days equals the whole-history alerts with the same multiplicities.
    """
    trx, atms = _inputs(spark, data_dir)
    return daily_increment(trx, atms, day, limit_kmh).drop("arrival_day")


def daily_increment(trx: DataFrame, atms: DataFrame, day: dt.date, limit_kmh: float) -> DataFrame:
    """Alerts whose later arrival falls on ``day``, with an ``arrival_day`` column.

    For a positive limit, history rows farther in time from every row of the day than the longest
    possible alert gap cannot pair into an alert, so the history read is limited to that time
    range; the filter reaches the Parquet scan.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    arrived = F.col("arrival_time")  # compared as it is stored, so that the scan can skip other days
    known = trx.where(arrived < F.lit(start + dt.timedelta(days=1)))
    band = alert_band_minutes(limit_kmh)
    if band is not None:
        span = known.where(arrived >= F.lit(start)).agg(
            F.min("trx_time").alias("lo"), F.max("trx_time").alias("hi")
        ).first()
        if span["lo"] is None:
            known = known.where(F.lit(False))
        else:
            gap = dt.timedelta(minutes=band)
            lo, hi = span["lo"] - gap, span["hi"] + gap
            known = known.where((F.col("trx_time") >= F.lit(lo)) & (F.col("trx_time") <= F.lit(hi)))
    history = located(identified_rows(known, atms))
    rows = history.withColumn("_new", arrived >= F.lit(start))
    side = rows.select("card_id", "_new", F.struct(pair_row(rows).alias("r"), F.col("row_id").alias("i")).alias("_o"))
    new, old = side.where("_new"), side.where(~F.col("_new"))

    def oriented(left: DataFrame, right: DataFrame) -> DataFrame:
        l, r = left.alias("l"), right.alias("r")
        cond = (F.col("l.card_id") == F.col("r.card_id")) & (F.col("l._o") < F.col("r._o"))
        return l.join(r, cond).select(F.col("l._o.r").alias("a"), F.col("r._o.r").alias("b"))

    # Pairs with at least one row of the day: (day row first, any row) plus (earlier-day row first,
    # day row). Only the day's rows drive each join, so the work grows with the day, not the history.
    pairs = oriented(new, side).unionByName(oriented(old, new))
    alerts = above_limit(score_pairs(pairs), limit_kmh)
    return alerts.withColumn("arrival_day", F.lit(day).cast("date"))


def run_incremental_daily_alerts(
    spark: SparkSession, data_dir: str, table_path: str, day: dt.date = DEFAULT_DAY, limit_kmh: float = DEFAULT_LIMIT_KMH
) -> DataFrame:
    """Add ``day``'s alerts to an alerts table partitioned by arrival day.

    Re-running a day replaces that day's folder, also by an empty one; other days are untouched.
    """
    trx, atms = _inputs(spark, data_dir)
    folder = f"{table_path}/arrival_day={day.isoformat()}"
    write_table(daily_increment(trx, atms, day, limit_kmh).drop("arrival_day"), folder, mode="overwrite")
    return spark.read.parquet(folder).withColumn("arrival_day", F.lit(day).cast("date"))


def alert_budget_limit_report(spark: SparkSession, data_dir: str, budget: int = 1000) -> DataFrame:
    """Lowest limit giving at most ``budget`` alerts over the whole history."""
    trx, atms = _inputs(spark, data_dir)
    return A.alert_budget_limit(scored_pairs(trx, atms, only_located=True), budget)


def approx_speed_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of the finite pair speeds."""
    trx, atms = _inputs(spark, data_dir)
    # Pairs without coordinates have no finite speed, so they are never formed.
    return speed_quantiles(scored_pairs(trx, atms, only_located=True))


