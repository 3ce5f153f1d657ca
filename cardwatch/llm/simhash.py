"""Near-duplicate documents by SimHash fingerprints, linked with the help of pivot distance tables.

A document's 64-bit fingerprint sums up its word shingles; documents whose fingerprints differ in
few bits are near copies. Equal fingerprints are merged first. Fingerprints that differ in at most
``MAX_BITS`` of 64 bits agree in at least two of six bit blocks, so every link is found among
fingerprints that share a pair of blocks. Each fingerprint also carries its distances to ``PIVOTS``
reference fingerprints: by the triangle inequality no two linked ones differ by more than
``MAX_BITS`` in any of them, which discards nearly all chance meetings before the bits are compared.

Thousands of slightly different copies would make millions of links. So every shared pair of
blocks first links its members only to one hub, and the full comparison then runs only between
fingerprints that these links have not yet connected. Components are the same as with all links.
No table of fingerprints is broadcast, so the driver's memory does not grow with the documents.

Defined cases: a text with fewer words than a shingle is one shingle; NULL and blank texts have the
fingerprint zero, which is linked like any other; repeated rows fall into one group; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardwatch.llm.graph import connected_components
from cardwatch.llm.tables import materialise, read_corpus

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = 16

# Six bit blocks (first bit, width); four differing bits leave at least two of them equal.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change case
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    last = max(len(words) - shingle_words, 0)
    ends = starts[min(shingle_words, len(words)):]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last + 1, 50_000):  # bounds the memory for very long texts
        hashes = np.array([xxh64_intdigest(line[a : b - 1], HASH_SEED) for a, b in zip(starts[at : min(at + 50_000, last + 1)], ends[at:])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last + 1, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return compute(text)


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _with_pivots(prints: DataFrame) -> DataFrame:
    """Adds the table of distances to the reference fingerprints, which are fixed random ones."""
    references = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, PIVOTS)
    return prints.withColumn("pivots", F.array(*[_differing_bits(F.col("fp"), F.lit(int(r))).cast("tinyint") for r in references]))


def _near(a: str, b: str, max_bits: int) -> Column:
    """Whether two fingerprints are linked: no pivot distance rules it out, and the bits agree."""
    gap = F.array_max(F.zip_with(f"{a}.pivots", f"{b}.pivots", lambda x, y: F.abs(x - y)))
    return (gap <= max_bits) & (_differing_bits(F.col(f"{a}.fp"), F.col(f"{b}.fp")) <= max_bits)


def _shared_blocks(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for every pair of bit blocks of every fingerprint, with a key that equal ones share."""
    if max_bits > len(BLOCKS) - 2:
        raise ValueError(f"at most {len(BLOCKS) - 2} differing bits leave two blocks equal")
    masks = [sum(((1 << width) - 1) << first for first, width in pair) for pair in combinations(BLOCKS, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    return prints.withColumn("key", F.explode(keys))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(node, component)`` for the distinct fingerprints ``fp`` that have a link to another one."""
    keyed = _shared_blocks(_with_pivots(prints.select("fp")), max_bits)
    member = F.struct("fp", "pivots")
    hubs = keyed.groupBy("key").agg(F.min_by(member, F.xxhash64("fp")).alias("h"), F.count("*").alias("members")).where("members > 1")
    to_hub = keyed.select("key", member.alias("m")).join(hubs.hint("merge"), "key").where((F.col("m.fp") != F.col("h.fp")) & _near("m", "h", max_bits))
    first = materialise(connected_components(to_hub.select(F.col("m.fp").alias("a"), F.col("h.fp").alias("b"))))

    # between fingerprints that the hubs have not connected, every pair that shares blocks is compared
    grouped = prints.select("fp").join(first.hint("merge"), prints["fp"] == first["node"], "left").select("fp", F.coalesce("component", "fp").alias("part"))
    keyed = materialise(_shared_blocks(_with_pivots(grouped), max_bits))
    open_keys = keyed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    rows = keyed.join(open_keys.hint("merge"), "key", "left_semi").select("key", "part", member.alias("m"))
    pairs = rows.alias("x").join(
        rows.select(F.col("key").alias("key2"), F.col("part").alias("part2"), F.col("m").alias("n")).hint("merge"),
        (F.col("key") == F.col("key2")) & (F.col("part") < F.col("part2")) & _near("m", "n", max_bits),
    )
    rest = pairs.select(F.col("part").alias("a"), F.col("part2").alias("b")).distinct()
    return connected_components(rest.union(first.select("node", "component")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document ``doc_id, fp, component_id``, the least id of all documents it is linked to."""
    prints = materialise(docs.select("doc_id", fingerprints(docs["text"], shingle_words).alias("fp")))
    distinct = materialise(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = linked_fingerprints(distinct, max_bits)
    classes = distinct.join(linked.hint("merge"), distinct["fp"] == linked["node"], "left").select("fp", "first_id", F.coalesce("component", "fp").alias("part"))
    classes = materialise(classes)
    ids = classes.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(ids.hint("merge"), "part").select("fp", "component_id").hint("merge"), "fp").select("doc_id", "fp", "component_id")


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of every group the document with the least id stays."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
