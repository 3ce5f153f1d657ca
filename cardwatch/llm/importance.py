"""Drawing documents that resemble a target corpus, by importance resampling over hashed word n-grams.

Every word and every pair of neighbouring words is a feature, and a hash deals features into ``BUCKETS``
buckets. A bucket's gain is the logarithm of how much more frequent it is in the target than in the
documents, in thousandths. A document's weight is the mean gain of its features. Random noise (Gumbel, from
a hash of the document's id) is added, and the highest sums are drawn: a draw without replacement in
proportion to the weights, which is the same in every run.

Weights are summed bit by bit. A document's counts per bucket are sliced into planes: plane ``j`` has a bit
for every bucket, set if the count has bit ``j``. Gains are sliced likewise, the highest plane being the
sign. The bits that two planes share, counted and weighted by their two powers of two, add up to the exact
sum of count times gain.

Defined cases: NULL texts have no features and weight 0; a document without an id has the noise of the
empty id; repeated rows are each weighed, drawn and ranked; without target texts all buckets count as
equally rare in the target; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardwatch.llm.tables import materialise, read_corpus
from cardwatch.operators.joins import broadcast_if_small

BUCKETS = 10_000
MIN_WORDS = 20  # of a document that can be drawn
DRAWN_PERCENT = 25
SEED = 7

PLANE_BYTES = -(-BUCKETS // 64) * 8
DOCS_AT_ONCE = 32

# Upper-case ASCII letters become lower-case, and every ASCII character but letters and digits a space.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)).lower()


def feature_buckets(text: str | None) -> np.ndarray:
    """The bucket of every feature of a text, repeats included."""
    words = (text or "").encode().translate(FOLDED).split()
    hashes = [crc32(w) for w in words] + [crc32(b"%b %b" % pair) for pair in pairwise(words)]
    return np.array(hashes, dtype=np.int64) % BUCKETS


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket. Every task adds up its own, so a few numbers of each are shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(feature_buckets(text), minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": found, "n": totals[found]})

    totals = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, from its features in the documents and in the target."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(((t + 1) * all_documents) / ((s + 1) * all_target))) for s, t in zip(documents.tolist(), target.tolist())])


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The lowest bits of every row of numbers, as ``planes`` sets of packed bits, lowest first."""
    bits = np.stack([numbers >> j & 1 for j in range(planes)], axis=-2).astype(np.uint8)
    packed = np.packbits(bits, axis=-1)
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, PLANE_BYTES - packed.shape[-1])]
    return np.pad(packed, padding).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes of signed gains, and what a bit of each is worth."""
    size = int(np.abs(gains).max()).bit_length() + 1
    worth = 1 << np.arange(size, dtype=np.int64)
    worth[-1] = -worth[-1]
    return bit_planes(gains, size), worth


def gain_sums(counts: np.ndarray, planes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """For every row of bucket counts the exact sum of count times gain."""
    sliced = bit_planes(counts, int(counts.max(initial=0)).bit_length() or 1)
    sums = np.zeros(len(counts), dtype=np.int64)
    for j in range(sliced.shape[1]):
        shared = np.bitwise_count(sliced[:, j, None] & planes).sum(axis=2, dtype=np.int64)
        sums += shared @ worth << j
    return sums


def noise(key: Column) -> Column:
    """Gumbel noise in thousandths, from a hash of the document's id."""

    @F.pandas_udf("long")
    def compute(keys: pd.Series) -> pd.Series:
        return pd.Series([math.floor(-1000 * math.log(-math.log((int(k, 16) + 0.5) / 2**32))) for k in keys], dtype="int64")

    return compute(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8))


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``n_features`` and ``weight`` of a text column, as a struct."""
    planes, worth = gain_planes(gains)

    @F.pandas_udf("n_features long, weight long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, sums = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for k in range(0, len(batch), DOCS_AT_ONCE):
                counts = np.array([np.bincount(feature_buckets(t), minlength=BUCKETS) for t in batch[k : k + DOCS_AT_ONCE]])
                features[k : k + len(counts)] = counts.sum(axis=1)
                # documents with large counts have more planes, so these are sliced apart
                for some in (counts.max(axis=1) < 8, counts.max(axis=1) >= 8):
                    if some.any():
                        sums[k : k + len(counts)][some] = gain_sums(counts[some], planes, worth)
            yield pd.DataFrame({"n_features": features, "weight": sums // np.maximum(features, 1)})

    return compute(text)


def ranked_draw(scored: DataFrame) -> DataFrame:
    """``scored`` with ``rank``, from 1 by falling ``score`` and then ``doc_id``, for the documents drawn.

    Documents are sorted by ranges over all tasks. Only the number of rows of each range is gathered, so no
    task sees more than its range, however many rows share an id or a score.
    """
    # n words have n - 1 pairs
    rows = materialise(scored.withColumn("eligible", F.col("n_features") >= 2 * MIN_WORDS - 1).withColumn("row", F.monotonically_increasing_id()), "importance")
    drawn = rows.where("eligible").count() * DRAWN_PERCENT // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("row")]
    # the upper bits of the position number the ranges, the others the rows of a range
    placed = materialise(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()), "importance")
    part = F.shiftright("position", 33)
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("position").bitwiseAND(2**33 - 1) + 1
    return placed.withColumn("part", part).join(broadcast_if_small(parts), "part").select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """All documents as ``doc_id, n_features, weight, score, rank``; ``rank`` is NULL for those not drawn."""
    gains = bucket_gains(bucket_totals(docs), bucket_totals(target))
    weighed = docs.select("doc_id", weigh(F.col("text"), gains).alias("w"), noise(F.col("doc_id")).alias("noise"))
    return ranked_draw(weighed.select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score")))


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of all documents that resembles the benchmark texts, drawn by importance."""
    return resample(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
