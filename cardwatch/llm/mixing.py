"""Mixing the sources of a corpus to target weights, by thresholds on a hash instead of a sort.

Every document has a fixed 36-bit hash. A source whose target is ``k`` times its size plus a rest
takes every document ``k`` times, and once more those documents whose hash lies below the source's
threshold. The threshold is found by histograms: words are summed per source and hash bucket, the
bucket in which the running sum crosses the rest is kept, and only that bucket is split further.
Three levels of 4,096 buckets separate single documents in sources of billions of rows, so no
source is ever sorted and no task holds more than one source's 4,096 bucket sums.

Defined cases: a NULL or blank text has size 0 and is taken 0 words; NULL is a source of its own,
the last one; repeated rows of one document share a hash and are taken together; an empty table
gives an empty mix. The same input always gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardwatch.llm.tables import materialise, read_corpus, word_count
from cardwatch.operators.joins import broadcast_if_small

LEVELS = 3
LEVEL_BITS = 12

# Weights that the sources take in turn, in the order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
# Total of all targets relative to the size of the corpus, and of one target to its source's size.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0


def _prefix(level: int) -> Column:
    """The leading ``level`` groups of hash bits."""
    return F.shiftrightunsigned("mix_hash", LEVEL_BITS * (LEVELS - level))


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_repeats=MAX_REPEATS) -> DataFrame:
    """Per source its size and target: shares of the total by weight, each at most ``max_repeats`` sizes.

    What a capped source cannot take goes to the others by weight. With the sources ordered by room
    per weight, the capped ones come first. ``level`` is the words per unit of weight if just the
    sources before a row were capped; it rises up to the first source that it does not overfill and
    falls after it, so the largest level that overfills nothing is the right one.
    """
    # one row per source: the windows below hold the list of sources, never documents
    order = W.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    by_room = W.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    everything = by_room.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", level)
        .withColumn("open_level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("room"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("room"))))
        .select("source", "source_size", "target")
    )


def _boundary(sizes: DataFrame, open_buckets: DataFrame, level: int) -> DataFrame:
    """Splits each source's open bucket into 4,096 and keeps the one in which the rest runs out."""
    rows = sizes.withColumn("bucket", _prefix(level)).withColumn("parent", _prefix(level - 1))
    o = broadcast_if_small(open_buckets.select(F.col("source").alias("o_source"), F.col("parent").alias("o_parent"), "rest"))
    histogram = (
        rows.join(o, rows["source"].eqNullSafe(o["o_source"]) & (rows["parent"] == o["o_parent"]))
        .groupBy("source", "bucket", "rest").agg(F.sum("size").alias("words"))
    )
    up_to = W.partitionBy("source").orderBy("bucket")
    return (
        histogram.withColumn("upto", F.sum("words").over(up_to))
        .where(F.col("upto") > F.col("rest"))
        .groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "words"), "bucket").alias("b"))
        .select("source", F.col("b.bucket").alias("parent"), F.col("b.rest").alias("rest"), F.col("b.words").alias("words"))
    )


def _mix_hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - LEVELS * LEVEL_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, mix_hash`` of every document."""
    return materialise(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), _mix_hash(docs["doc_id"]).alias("mix_hash")))


def mix_plan(sizes: DataFrame, **targets) -> DataFrame:
    """Per source its size, target, whole copies and the hash threshold of the extra copy."""
    plan = materialise(
        source_targets(sizes, **targets)
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    )
    bucket = plan.where("rest > 0").select("source", F.lit(0).cast("long").alias("parent"), "rest")
    for level in range(1, LEVELS + 1):
        bucket = materialise(_boundary(sizes, bucket, level))
    # the last bucket holds one document as a rule: it is taken when that brings the sum nearer
    threshold = F.col("parent") + F.when(F.col("rest") * 2 >= F.col("words"), 1).otherwise(0)
    b = bucket.select(F.col("source").alias("b_source"), threshold.alias("threshold"))
    return broadcast_if_small(
        plan.join(broadcast_if_small(b), plan["source"].eqNullSafe(b["b_source"]), "left").select(
            F.col("source").alias("plan_source"), "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")
        )
    )


def repeats(mix_hash: Column) -> Column:
    """How often the mix takes a document, given its source's plan."""
    return (F.col("copies") + (mix_hash < F.col("threshold")).cast("long")).cast("int")


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """Per document ``doc_id, source, size, source_size, target, repeats``."""
    sizes = document_sizes(docs)
    plan = mix_plan(sizes, **targets)
    return sizes.join(plan, sizes["source"].eqNullSafe(plan["plan_source"])).select(
        "doc_id", "source", "size", "source_size", "target", repeats(F.col("mix_hash")).alias("repeats")
    )


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it (0, 1 or 2 times)."""
    plan = mix_plan(document_sizes(docs), **targets)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (
        rows.join(plan, F.col("row.source").eqNullSafe(plan["plan_source"]))
        .select("row", F.explode(F.array_repeat(F.lit(0), repeats(_mix_hash(F.col("row.doc_id"))))))
        .select("row.*")
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken of each, beside its source's size and target."""
    mix = mix_sources(read_corpus(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")
