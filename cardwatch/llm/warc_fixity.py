"""Fixity audit of replicated WARC archives with Merkle trees.

Every record is hashed where it lies. The records of an archive are grouped by ordered ranges of
their offsets, each range is hashed from its records, and ranges are joined ``FANOUT`` at a time
into larger ones up to one root per archive. Two replicas are compared by their roots first; only
below roots that differ are the next ranges compared, and so on down to the damaged records. Equal
archives cost one comparison, and no record is moved: only hashes are.

Defined cases: a record with NULL content hashes like an empty one; repeated rows are part of a
range's hash, and one that only one replica repeats is reported as changed; an archive that only one
replica holds is reported record by record; empty tables have no damage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardwatch.llm.tables import materialise

RANGE_BYTES = 65_536
FANOUT = 16
ARCHIVE_PAGES = 10_000


def warc_records(pages: DataFrame, archive_pages: int = ARCHIVE_PAGES) -> DataFrame:
    """Crawled pages as WARC response records: ``archive, record_id, content``, in the order of the page ids."""
    body = F.coalesce("html", F.lit(""))
    record_id = F.format_string("<urn:page:%s>", F.col("page_id").cast("string"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: "), record_id, F.lit("\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    archive = F.format_string("pages-%08d.warc", F.coalesce(F.floor(F.col("page_id") / archive_pages), F.lit(0)))
    return pages.select(archive.alias("archive"), "page_id", record_id.alias("record_id"), F.concat(header, body, F.lit("\r\n\r\n")).cast("binary").alias("content"))


def record_hashes(records: DataFrame) -> DataFrame:
    """``records`` with ``length`` and ``hash`` in place of ``content``."""
    content = F.coalesce("content", F.lit(b""))
    return records.select(*[c for c in records.columns if c != "content"], F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("hash"))


def with_offsets(hashes: DataFrame) -> DataFrame:
    """Adds ``offset``, where each record begins in its archive, by the order of ``page_id``.

    An archive holds a bounded number of records, and only their hashes are moved.
    """
    earlier = W.partitionBy("archive").orderBy("page_id").rowsBetween(W.unboundedPreceding, -1)
    return hashes.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def _joined_hash(*parts: str) -> Column:
    """One hash of the members of a range, in the order of the first part."""
    members = F.transform(F.sort_array(F.collect_list(F.struct(*parts))), lambda m: m.cast("string"))
    return F.sha2(F.array_join(members, ""), 256).alias("hash")


def _range(place: str, size: int) -> Column:
    return F.floor(F.col(place) / size)


def merkle_tree(hashes: DataFrame, height: int) -> list[DataFrame]:
    """``archive, node, hash`` per level: first the ranges of ``RANGE_BYTES``, last the roots."""
    levels = [materialise(hashes.groupBy("archive", _range("offset", RANGE_BYTES).alias("node")).agg(_joined_hash("offset", "length", "hash")), "merkle")]
    for _ in range(height):
        levels.append(materialise(levels[-1].groupBy("archive", _range("node", FANOUT).alias("node")).agg(_joined_hash("node", "hash")), "merkle"))
    return levels


def _within(rows: DataFrame, node: Column, suspects: DataFrame) -> DataFrame:
    """The rows that lie below a suspect range."""
    return rows.withColumn("parent", node).join(suspects.select("archive", F.col("node").alias("parent")), ["archive", "parent"], "left_semi").drop("parent")


def _unequal(a: DataFrame, b: DataFrame, place: str) -> DataFrame:
    """Places whose hashes differ or that one side lacks, with both hashes."""
    return a.select("archive", place, F.col("hash").alias("left")).join(b.select("archive", place, F.col("hash").alias("right")), ["archive", place], "full").where(
        ~F.col("left").eqNullSafe(F.col("right"))
    )


def locate_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive, offset, damage`` of every record in which a replica differs from the original.

    Both tables have ``archive, record_id, offset, length, hash``; ``offset`` is the original's if it has the record. ``damage`` is ``changed``, ``missing`` (from
    the replica) or ``extra`` (only there).
    """
    end = original.select("offset").union(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    height = 0
    while end // RANGE_BYTES >= FANOUT**height:
        height += 1
    suspects = None
    for a, b in zip(reversed(merkle_tree(original, height)), reversed(merkle_tree(replica, height))):
        if suspects is not None:
            a, b = (_within(x, _range("node", FANOUT), suspects) for x in (a, b))
        suspects = materialise(_unequal(a, b, "node").select("archive", "node"), "merkle")
    # a lost record shifts all after it, so records are matched by their id and not by their place
    a, b = (_within(x, _range("offset", RANGE_BYTES), suspects).groupBy("archive", "record_id").agg(F.min("offset").alias("offset"), _joined_hash("length", "hash")) for x in (original, replica))
    damage = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").otherwise("changed")
    places = a.select("archive", "record_id", "offset").join(b.select("archive", "record_id", F.col("offset").alias("there")), ["archive", "record_id"], "full")
    found = _unequal(a, b, "record_id").join(places, ["archive", "record_id"])
    return found.select("archive", F.coalesce("offset", "there").alias("offset"), damage.alias("damage"))
