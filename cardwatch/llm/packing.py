"""Packing tokenised documents into sequences of fixed length, by patterns of document lengths.

The lengths of all pieces are counted in one histogram with a bin per length, which is all that the
packing needs to know of a corpus of any size. Patterns of one to three lengths that fill a
sequence exactly are enumerated, non-negative least squares finds how often each has to be repeated
to use up the histogram, the rounded repeats are taken, and best fit packs what they leave.
Every piece then looks up its place by its length and its rank among the pieces of that length. The
tasks that cut the pieces number them as they go, so ranks need no sort, and the ids stay where they
were written.

Defined cases: NULL and empty texts are one end token; only documents longer than a sequence are
cut; repeated rows are packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardwatch.llm.tables import bound_batches, materialise, read_corpus
from cardwatch.llm.tokens import encode_documents
from cardwatch.operators.joins import broadcast_if_small

SEQUENCE_TOKENS = 2048
FIT_ROUNDS = 200

# Tokens that a task gathers before it hands on a batch of pieces.
TOKENS_AT_ONCE = 2_000_000

_RANK_BITS = 44


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Tokenised documents, cut where they exceed a sequence: ``doc_id, piece, start, length, part, nth, ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids. The first piece takes what is over, so
    all others fill a sequence. ``part`` is the task that cut a piece, and ``nth`` how many pieces
    of the same length that task had cut before.
    """
    bound_batches(docs.sparkSession)
    more = [("piece", T.IntegerType()), *((name, T.LongType()) for name in ("start", "length", "part", "nth")), ("ids", T.BinaryType())]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(*f) for f in more)])
    arrow = to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, cut_before = TaskContext.get().partitionId(), Counter()
        rows, held = [], 0
        for doc_id, ids in encode_documents(batches, tokenizer):
            piece, start, end = 0, 0, len(ids) % capacity or capacity
            while start < len(ids):
                rows.append((doc_id, piece, start, end - start, part, cut_before[end - start], ids[start:end].tobytes()))
                cut_before[end - start] += 1
                piece, start, end = piece + 1, end, end + capacity
            held += len(ids)
            if held > TOKENS_AT_ONCE:
                yield batch(rows)
                rows, held = [], 0
        if rows:
            yield batch(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sets of two or three of the given lengths that fill a sequence exactly; 0 fills up pairs."""
    there = np.zeros(capacity + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    found = [np.empty((0, 3), dtype=np.int64)]
    for a in lengths[(3 * lengths >= capacity) & (lengths < capacity)]:  # the longest of the three
        b = np.arange((capacity - a + 1) // 2, min(a, capacity - a) + 1)
        b = b[there[b] & there[capacity - a - b] & (b > 0)]
        found.append(np.stack([np.full_like(b, a), b, capacity - a - b], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative repeats whose summed patterns come closest to the histogram in least squares.

    Multiplicative updates keep every repeat non-negative and need only sums over the patterns.
    """
    columns = patterns.T
    weight = [(c > 0).astype(float) for c in columns]
    wanted = sum(w * histogram[c] for w, c in zip(weight, columns))
    repeats = np.full(len(patterns), histogram.sum() / max(3 * len(patterns), 1))
    for _ in range(rounds if len(patterns) else 0):
        used = sum(np.bincount(c, repeats * w, len(histogram)) for w, c in zip(weight, columns))
        repeats *= wanted / np.maximum(sum(w * used[c] for w, c in zip(weight, columns)), 1e-12)
    return repeats


class Layout:
    """Places for ranked pieces: runs of equally long pieces at one offset of successive sequences."""

    def __init__(self, histogram: np.ndarray, capacity: int):
        self.left, self.next_rank, self.sequences, self.runs = histogram.copy(), np.zeros_like(histogram), 0, []
        self._place_patterns(capacity)
        self._best_fit(capacity)
        self.left = self.next_rank = None
        runs = np.array(self.runs, dtype=np.int64).reshape(-1, 4)
        self.runs = runs[np.argsort(runs[:, 0])]

    def _put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append(((length << _RANK_BITS) + self.next_rank[length], self.next_rank[length], sequence, offset))
        self.next_rank[length] += count
        self.left[length] -= count

    def _place_patterns(self, capacity: int) -> None:
        full = int(self.left[capacity])
        if full:
            self._put(capacity, full, 0, 0)
            self.sequences = full
        patterns = full_patterns(np.flatnonzero(self.left), capacity)
        repeats = np.rint(fit_repeats(patterns, self.left)).astype(np.int64)
        order = np.argsort(-repeats, kind="stable")
        for pattern, wanted in zip(patterns[order].tolist(), repeats[order].tolist()):
            if not wanted:
                break
            lengths = [n for n in pattern if n]
            times = min(wanted, *(int(self.left[n]) // lengths.count(n) for n in lengths))
            if times:
                offset = 0
                for n in lengths:
                    self._put(n, times, self.sequences, offset)
                    offset += n
                self.sequences += times

    def _best_fit(self, capacity: int) -> None:
        """Longest pieces first, each into the open sequences with the least room that suffices."""
        room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while self.left[length]:
                free = min((r for r in room if r >= length), default=0)
                if free:
                    first, many = room[free].pop()
                    if not room[free]:
                        del room[free]
                else:
                    each = capacity // length
                    free, first, many = capacity, self.sequences, max(int(self.left[length]) // each, 1)
                    self.sequences += many
                times = min(many, int(self.left[length]))
                self._put(length, times, first, capacity - free)
                if free > length:
                    room[free - length].append((first, times))
                if many > times:
                    room[free].append((first + times, many - times))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``sequence_id`` and ``offset`` of stored pieces, in place of ``part`` and ``nth``.

    Pieces have a ``length`` of 1 to ``capacity``, and ``nth`` numbers those of one length and part from 0.
    """
    counts = materialise(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "packing")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        histogram[row["length"]] = row["n"]
    runs = pieces.sparkSession.sparkContext.broadcast(Layout(histogram, capacity).runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, first_rank, sequence, offset = runs.value.T
        at = np.searchsorted(keys, (length.to_numpy() << _RANK_BITS) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first_rank[at], "offset": offset[at]})

    # a rank is the number within the part, after all pieces of that length in earlier parts
    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = broadcast_if_small(materialise(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "packing"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.*")


def packed_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """The token ids of all documents with their places: ``doc_id, piece, start, length, ids, sequence_id, offset``."""
    return pack_pieces(materialise(token_pieces(docs, capacity, tokenizer), "packing"), capacity)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = packed_documents(read_corpus(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
