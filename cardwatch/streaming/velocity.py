"""Velocity check of each arriving transaction against the card's latest one, kept from batch to batch.

What is kept of a card is one row, its located transaction with the greatest time so far, so an alert needs
no window and no further transaction. A late row is compared but never replaces a newer one.

The rows of a very busy card in one micro-batch are divided into blocks by arrival time. Only the latest row of
each block is carried on to the next ones, so such a card is spread over many tasks. All other cards are one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardwatch.operators.joins import broadcast_if_small
from cardwatch.operators.pairs import ORDER_FIELDS, above_limit, located, score_pairs
from cardwatch.session import ensure_utc
from cardwatch.streaming.jobs import DEFAULT_LIMIT_KMH, _start
from cardwatch.streaming.sources import transaction_stream

BLOCK_SECONDS = 600
# Cards with more rows than this in one micro-batch are divided into blocks.
BUSY_ROWS = 100

# A card's rows are taken in the order of batch, arrival and then the other fields, NULLs first. The latest
# row is the greatest of these structs: of equal times the row that was taken last.
_ROW = ["trx_time", "batch", "arrival_time", *ORDER_FIELDS[1:]]


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``block``: a stretch of arrival time for cards with more than ``BUSY_ROWS``, else 0."""
    busy = rows.groupBy("card_id").count().where(F.col("count") > BUSY_ROWS).select("card_id", F.lit(True).alias("busy"))
    if busy.isEmpty():
        return rows.withColumn("block", F.lit(0).cast("long"))
    block = F.floor(F.unix_micros("arrival_time") / F.lit(BLOCK_SECONDS * 1_000_000))
    return rows.join(broadcast_if_small(busy), "card_id", "left").withColumn("block", F.when(F.col("busy"), block).otherwise(0))


def _carried(tops: DataFrame, latest: DataFrame | None) -> DataFrame:
    """``card_id, block, row, new``: the latest row of each card and block, and before them the one kept so far."""
    tops = tops.select("card_id", "block", "row", F.lit(True).alias("new"))
    if latest is None:
        return tops
    return latest.select("card_id", F.lit(None).cast("long").alias("block"), "row", F.lit(False).alias("new")).union(tops)


def compared_rows(rows: DataFrame, carried: DataFrame) -> DataFrame:
    """Every new ``row`` of a card with ``last``, the latest transaction before it."""
    blocks = W.partitionBy("card_id").orderBy("new", "block").rowsBetween(W.unboundedPreceding, -1)
    before = carried.withColumn("row", F.max("row").over(blocks)).where("new and row is not null")
    both = rows.select("card_id", "block", "row", F.lit(True).alias("new")).union(before.select("card_id", "block", "row", F.lit(False)))
    within = W.partitionBy("card_id", "block").orderBy("new", "row.arrival_time", "row").rowsBetween(W.unboundedPreceding, -1)
    return both.withColumn("last", F.max("row").over(within)).where("new and last is not null").select("row", "last")


def velocity_writer(atms: DataFrame, out_dir: str, limit_kmh: float):
    """The ``foreachBatch`` function: writes a batch's alerts, and the latest row of every card for the next batch."""
    places = broadcast_if_small(located(atms.select("atm_id", "latitude", "longitude")))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(places, "atm_id").withColumn("batch", F.lit(batch_id).cast("long"))
        rows = _in_blocks(rows).select("card_id", "block", F.struct(*_ROW).alias("row"))
        tops = rows.groupBy("card_id", "block").agg(F.max("row").alias("row"))
        tops.write.mode("overwrite").parquet(f"{out_dir}/blocks/{batch_id}")
        tops = batch.sparkSession.read.schema(tops.schema).parquet(f"{out_dir}/blocks/{batch_id}")
        latest = batch.sparkSession.read.parquet(f"{out_dir}/latest/{batch_id - 1}") if batch_id else None
        carried = _carried(tops, latest)
        carried.groupBy("card_id").agg(F.max("row").alias("row")).write.mode("overwrite").parquet(f"{out_dir}/latest/{batch_id}")
        new, last = (F.struct(*[F.col(side)[c].alias(c) for c in ORDER_FIELDS]) for side in ("row", "last"))
        pairs = compared_rows(rows, carried).select(F.least(new, last).alias("a"), F.greatest(new, last).alias("b"))
        above_limit(score_pairs(pairs), limit_kmh).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    return write


def run_card_velocity(
    spark: SparkSession, source_path: str, atms: DataFrame, out_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Check what has arrived at ``source_path`` since the last run and return all alerts so far.

    A batch that is replayed after a failure replaces its own alerts and latest rows.
    """
    ensure_utc(spark)
    stream = transaction_stream(spark, source_path, max_files_per_trigger)
    _start(stream, f"{out_dir}/_checkpoint", velocity_writer(atms, out_dir, limit_kmh))
    return spark.read.parquet(f"{out_dir}/alerts").drop("batch")
