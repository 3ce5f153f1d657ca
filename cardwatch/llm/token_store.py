"""A token file format with random access: directly addressable codes in Parquet.

A store is a folder of Parquet files. Documents are stored in ascending order of their ids, split
into parts (one per writing task) and blocks of whole documents, about ``BLOCK_TOKENS`` tokens each:

=========  ========================================================================
column     meaning
=========  ========================================================================
part       number of the part; all ids of a part are below those of the next
first      tokens of the part before this block
n_tokens   tokens in this block
doc_ids    the documents of this block, in order
starts     where in the block each of them begins
codes      the tokens as directly addressable codes, see ``pack_codes``
=========  ========================================================================

Codes split every id into chunks of eight bits. Level 0 holds the lowest chunk of all tokens, each
further level only those that have more chunks; a bitmap per level marks them, and a directory of
running counts says how many marks lie before every group of 512 bits. Token ``i`` of a level
therefore continues at place ``rank(i)`` of the next one, and any token is read by itself.

Defined cases: NULL and empty texts are stored as one end token; repeated rows are stored each; an
empty table gives an empty store.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_corpus
from cardwatch.llm.tokens import ID, encode_documents
from cardwatch.operators.joins import broadcast_if_small
from cardwatch.session import new_run_dir

BLOCK_TOKENS = 65_536
GROUP_BITS = 512

BLOCK_SCHEMA = "part int, first long, n_tokens long, doc_ids array<long>, starts array<long>, codes binary"


def pack_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes: the number of levels and their sizes, then every level in turn.

    A level is its chunks, its bitmap (lowest bit first, filled up to whole groups) and its
    directory of 32-bit counts.
    """
    levels, rest = [], ids.astype(ID)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.zeros(-(-len(rest) // GROUP_BITS) * GROUP_BITS, dtype=bool)
        bits[: len(rest)] = more
        marks = bits.reshape(-1, GROUP_BITS).sum(axis=1)
        directory = (np.cumsum(marks) - marks).astype(ID)
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8).tobytes() + np.packbits(bits, bitorder="little").tobytes() + directory.tobytes()))
        rest = rest[more] >> 8
    return struct.pack(f"<B{len(levels)}I", len(levels), *(n for n, _ in levels)) + b"".join(data for _, data in levels)


def _levels(codes: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Size of every level and where its chunks, bitmap and directory begin."""
    count = codes[0]
    at = 1 + 4 * count
    for size in struct.unpack_from(f"<{count}I", codes, 1):
        groups = -(-size // GROUP_BITS)
        bitmap = at + size
        directory = bitmap + groups * GROUP_BITS // 8
        yield size, at, bitmap, directory
        at = directory + 4 * groups


def unpack_codes(codes: bytes) -> np.ndarray:
    """All ids of a block."""
    levels = list(_levels(codes))
    ids = np.zeros(levels[0][0], dtype=ID)
    where = np.arange(len(ids))
    for k, (size, chunks, bitmap, directory) in enumerate(levels):
        ids[where] |= np.frombuffer(codes, np.uint8, size, chunks).astype(ID) << ID.type(8 * k)
        marks = np.unpackbits(np.frombuffer(codes, np.uint8, directory - bitmap, bitmap), bitorder="little", count=size)
        where = where[marks.astype(bool)]
    return ids


def token_at(codes: bytes, i: int) -> int:
    """The id at place ``i`` of a block, read without decoding others."""
    value = 0
    for k, (size, chunks, bitmap, directory) in enumerate(_levels(codes)):
        value |= codes[chunks + i] << (8 * k)
        if not codes[bitmap + i // 8] >> (i % 8) & 1:
            break
        group = i // GROUP_BITS
        before = int.from_bytes(codes[bitmap + group * GROUP_BITS // 8 : bitmap + i // 8 + 1], "little") & ((1 << (i - group * GROUP_BITS)) - 1)
        i = int.from_bytes(codes[directory + 4 * group : directory + 4 * group + 4], "little") + before.bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encodes the documents and writes them to a new store at ``path``, in ascending order of ids.

    The texts are dealt out by ranges of ids before they are encoded, so the only shuffle moves
    texts, and every task writes its own part.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, starts, tokens, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            columns = [[part], [first], [held], [doc_ids], [starts], [pack_codes(np.concatenate(tokens))]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "first", "n_tokens", "doc_ids", "starts", "codes"])

        for doc_id, ids in encode_documents(batches, tokenizer):
            doc_ids.append(doc_id)
            starts.append(held)
            tokens.append(ids)
            held += len(ids)
            if held >= BLOCK_TOKENS:
                yield block()
                first += held
                doc_ids, starts, tokens, held = [], [], [], 0
        if held:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store with ``start``, the number of tokens in the store before each."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one row per part: the window holds the list of parts, never tokens
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(broadcast_if_small(parts), "part").withColumn("start", F.col("before") + F.col("first"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id, start`` (tokens of all documents before it) ``, ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, starts, codes = (batch.column(k)[row].as_py() for k in range(4))
                documents = np.split(unpack_codes(codes), starts[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([start + s for s in starts], pa.int64()), pa.array([d.tobytes() for d in documents], pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return _placed_blocks(spark, path).select("start", "doc_ids", "starts", "codes").mapInArrow(decode, "doc_id long, start long, ids binary")


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The token at one position of a store."""
    row = _placed_blocks(spark, path).where((F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position)).select("start", "codes").first()
    if row is None:
        raise IndexError(position)
    return token_at(bytes(row["codes"]), position - row["start"])


def token_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to a new store and returns what it reads back, with a checksum of the ids."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_corpus(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / ID.itemsize).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
