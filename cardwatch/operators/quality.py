"""Data-quality views of the registry and the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import haversine_km, seconds_between, utc_date
from cardwatch.operators.joins import broadcast_if_small
from cardwatch.schemas import CARD_TRX


def unknown_atm_transactions(trx: DataFrame, atms: DataFrame) -> DataFrame:
    """Machine ids used by transactions that no registry row holds exactly."""
    known = broadcast_if_small(atms.select("atm_id").distinct())
    unknown = trx.join(known, "atm_id", "left_anti")
    return unknown.groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("trx_rows"),
        F.count_distinct("card_id").alias("cards"),
        F.min("trx_time").alias("first_trx"),
        F.max("trx_time").alias("last_trx"),
    )


def conflicting_atm_records(atms: DataFrame) -> DataFrame:
    """Machine ids held more than once, with distinct records and the largest coordinate shift."""
    full = F.struct(*[F.col(c) for c in atms.columns])
    dup = atms.groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(full).alias("distinct_records")
    ).where(F.col("records") >= 2)
    pts = atms.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "atm_id", "latitude", "longitude", F.monotonically_increasing_id().alias("_i")
    )
    l, r = pts.alias("l"), pts.alias("r")
    shifts = (
        l.join(r, (F.col("l.atm_id") == F.col("r.atm_id")) & (F.col("l._i") < F.col("r._i")))
        .select(
            F.col("l.atm_id").alias("atm_id"),
            haversine_km(F.col("l.latitude"), F.col("l.longitude"), F.col("r.latitude"), F.col("r.longitude")).alias("d"),
        )
        .groupBy("atm_id")
        .agg(F.max("d").alias("max_shift_km"))
    )
    return dup.join(shifts, "atm_id", "left")


def duplicate_transactions(trx: DataFrame) -> DataFrame:
    """Transaction ids occurring more than once: exact repeats, re-sends and reused ids.

    The rows of an id meet once, in the task that its id is dealt to, and are counted there: equal rows
    first, then rows of equal content, then the id. So the table is shuffled once and no row is multiplied.
    """
    columns = [f.name for f in CARD_TRX.fields]
    content = [c for c in columns if c != "arrival_time"]
    rows = trx.select(columns).repartition("trx_id").groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    contents = rows.groupBy(*content).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (
        contents.groupBy("trx_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_content"),
        )
        .where(F.col("rows") >= 2)
    )


def atm_coordinate_check(atms: DataFrame) -> DataFrame:
    """Registry rows with missing, placeholder (0, 0) or out-of-range coordinates, first issue only."""
    lat, lon = F.col("latitude"), F.col("longitude")
    issue = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("placeholder"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
    )
    return atms.select("atm_id", "latitude", "longitude", issue.alias("issue")).where(F.col("issue").isNotNull())


def late_arrival_report(trx: DataFrame) -> DataFrame:
    """Per UTC day of the transaction time: rows, rows late by over 1 h and 6 h, largest lag, early rows."""
    lag = seconds_between(F.col("arrival_time"), F.col("trx_time"))
    return (
        trx.select(utc_date(F.col("trx_time")).alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > 3600).alias("late_1h"),
            F.count_if(F.col("lag") > 21600).alias("late_6h"),
            F.max("lag").alias("max_lag_s"),
            F.count_if(F.col("lag") < 0).alias("early"),
        )
    )
