"""Removing repeated and nearly repeated lines across a corpus, by deletion neighbourhoods.

Lines are compared as sequences of words. Of equal lines the earliest (by document id, then line)
stays. A line of at least ``MIN_NEAR_WORDS`` words also goes if an earlier line turns into it by few
edits, each a word replaced, inserted or deleted: one edit, or one for every ``WORDS_AN_EDIT`` words
of the shorter line if that is more.

Short lines, with one edit, are found without comparing pairs: every line emits a hash of what is
left when one of its words is deleted, for each of its words, and lines within one edit share such a
hash. Each hash keeps only its earliest line as the partner of all others, so a line with thousands
of variants costs one row for each. Partners are then compared word by word. A deletion neighbourhood
has as many hashes as the line has words, so lines that cannot have a partner are set aside first:
one edit leaves the first or the second half of a line untouched.

Long lines are found by what is left when all words but a few neighbours are deleted. One edit in ten
words leaves six to nine words in a row untouched, more in longer lines. These hold three to six neighbouring runs
of ``RUN_WORDS`` words, and every line keeps the run with the least hash among as many neighbours, so two near
lines keep one in common. Lines that share one are compared if their lengths and sketches are close enough: a
sketch has a bit for the parity of the words in each of 64 classes, of which an edit turns two at most. Of those left,
the words are counted in more classes, and only lines whose counts agree are compared word by word. Lines are compared
with the earliest line of each run and length first, and only those still without a partner with all.

Defined cases: NULL texts and blank lines stay as they are; equal rows of one document are repeated
lines too, of which one stays in each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardwatch.llm.tables import materialise, read_corpus
from cardwatch.operators.joins import broadcast_if_small

MIN_NEAR_WORDS = 8
WORDS_AN_EDIT = 10
LONG_WORDS = 2 * WORDS_AN_EDIT  # from here on more than one edit is allowed
RUN_WORDS = 4
WORDS_AT_ONCE = 200_000
LINES_REMEMBERED = 500_000
CLASSES = 128  # that the words of a line are counted in

# What a hash of a neighbourhood stands for.
REPLACED, SHORTENED, WHOLE = 0, 1, 2

# The halves of a line, as flags.
FIRST, SECOND = 1, 2

_BASE = 0x9E3779B97F4A7C15  # odd, so that it can be divided by in 64-bit arithmetic
_INVERSE = pow(_BASE, -1, 2**64)


def hashed_lines(text: str | None) -> tuple[list[int], list[int], list[list[int]]]:
    """Numbers, hashes and half-line hashes of the lines that have words.

    A short line of enough words has four half-line hashes: its first and second half, as cut for its own
    length and for one word less. Two lines within one edit have a cut in common, and one half of it.
    """
    numbers, hashes, keys = [], [], []
    for number, line in enumerate((text or "").encode().split(b"\n")):
        if words := line.split():
            n = len(words)
            numbers.append(number)
            hashes.append(_hash(words))
            keys.append([h for m in (n, n - 1) for h in (_hash(words[: m // 2], 2 * m), _hash(words[n - m + m // 2 :], 2 * m + 1))] if MIN_NEAR_WORDS <= n <= LONG_WORDS else [])
    return numbers, hashes, keys


def _hash(words: list[bytes], seed: int = 0) -> int:
    unsigned = xxh64_intdigest(b" ".join(words), seed)
    return unsigned - (unsigned >> 63 << 64)


def document_lines(docs: DataFrame) -> DataFrame:
    """The lines that have words: ``place`` (document and line number), ``line_hash`` and ``keys``."""

    @F.pandas_udf("numbers array<int>, hashes array<long>, keys array<array<long>>")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([hashed_lines(t) for t in batch], columns=["numbers", "hashes", "keys"])

    lines = docs.select("doc_id", compute("text").alias("l")).select("doc_id", F.explode(F.arrays_zip("l.numbers", "l.hashes", "l.keys")).alias("l"))
    return lines.select(F.struct("doc_id", F.col("l.numbers").alias("line_no")).alias("place"), F.col("l.hashes").alias("line_hash"), F.col("l.keys").alias("keys"))


def neighbourhood(line: str, halves: int = FIRST | SECOND) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a line without each word of the given halves, and what each stands for.

    A line is a polynomial of its words' hashes. ``REPLACED`` hashes leave a gap where the word was,
    so lines that share one differ in that word only. ``SHORTENED`` ones close the gap and equal the
    ``WHOLE`` hash of the line that lacks the word.
    """
    words = np.array([xxh64_intdigest(w) for w in line.encode().split()], dtype=np.uint64)
    n = len(words)
    with np.errstate(over="ignore"):
        terms = words * np.cumprod(np.full(n, _BASE, dtype=np.uint64))
        upto = np.cumsum(terms)
        whole = upto[-1:]
        shortened = upto - terms + (whole - upto) * np.uint64(_INVERSE)
        gap = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) ^ np.uint64(n)
        replaced = (whole - terms) ^ gap
    # halves overlap by a word, as they are cut for the line's own length and for one word less
    searched = slice(0 if halves & FIRST else (n - 1) // 2, n if halves & SECOND else n // 2 + 1)
    shortened, replaced = np.unique(shortened[searched]), replaced[searched]
    kinds = np.repeat(np.array([REPLACED, SHORTENED, WHOLE], dtype=np.int8), [len(replaced), len(shortened), 1])
    return np.concatenate([replaced, shortened, whole]).view(np.int64), kinds


def within_edits(a: list[bytes], b: list[bytes]) -> bool:
    """Whether as few edits as their length allows turn one list of words into the other."""
    allowed = max(min(len(a), len(b)) // WORDS_AN_EDIT, 1)
    shift = len(b) - len(a)
    # an edit takes away one word at most
    if abs(shift) > allowed or len(set(a).difference(b)) > allowed or len(set(b).difference(a)) > allowed:
        return False
    return word_edits(a, b) <= allowed


def word_edits(a: list[bytes], b: list[bytes]) -> int:
    """The fewest edits that turn one list of words into the other.

    A column of the table of distances is held as two numbers, with a bit for each word of ``a``: whether the
    distance rises or falls there by one. A word of ``b`` takes a few operations on whole columns.
    """
    if not a:
        return len(b)
    places: dict[bytes, int] = {}
    for at, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << at
    column, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    rises, falls, edits = column, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        level = (((equal & rises) + rises) ^ rises) | equal
        right_rises, right_falls = falls | column & ~(level | rises), rises & level
        edits += bool(right_rises & last) - bool(right_falls & last)
        right_rises, right_falls = right_rises << 1 | 1, right_falls << 1
        rises, falls = (right_falls | ~(equal | falls | right_rises)) & column, right_rises & (equal | falls) & column
    return edits


def _neighbourhoods(lines: DataFrame) -> DataFrame:
    """A row for every hash of every line: ``hash, kind, place, line_hash``."""

    @F.pandas_udf("hashes array<long>, kinds array<tinyint>")
    def hashes(line: pd.Series, halves: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([neighbourhood(*row) for row in zip(line, halves)], columns=["hashes", "kinds"])

    near = lines.select("place", "line_hash", hashes("line", "halves").alias("h"))
    return near.select("place", "line_hash", F.explode(F.arrays_zip("h.hashes", "h.kinds")).alias("h")).select(
        F.col("h.hashes").alias("hash"), F.col("h.kinds").alias("kind"), F.struct("place", "line_hash").alias("owner")
    )


def _untouched(words: int) -> int:
    """The fewest words in a row that are left alone in a line of so many, with as many edits as it may have."""
    edits = words // WORDS_AN_EDIT
    return -(-(words - edits) // (edits + 1))


def _choices() -> list[tuple[int, int, float]]:
    """Among how many neighbouring runs lines choose: the number, and the shortest and longest lines that do so.

    Two near lines choose by the number that fits the shorter one, so the ranges overlap.
    """
    last = WORDS_AN_EDIT**2  # as many words are left alone in all longer lines
    least = {n: min(_untouched(m) for m in range(n, 2 * last)) for n in range(LONG_WORDS, last + 1)}
    lengths = {u: [n for n in least if least[n] == u] for u in sorted(set(least.values()))}
    return [(u - RUN_WORDS + 1, min(ns), float("inf") if last in ns else max(ns) + max(ns) // WORDS_AN_EDIT) for u, ns in lengths.items()]


CHOICES = _choices()


def _chosen_runs(lines: list[list[bytes]], line_hashes: list[int]) -> pd.DataFrame:
    """Some runs of words of every line: ``run, line_hash, words, sketch``.

    Chosen are the runs with the least hash among every few neighbours, as many as ``CHOICES`` says. Lines that
    have as many neighbours in common thus choose the same run there.
    """
    sizes = np.array([len(words) for words in lines])
    begins, line_of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(lines)), sizes)
    known = {word: xxh64_intdigest(word) for word in set(chain.from_iterable(lines))}
    hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(lines)), dtype=np.uint64, count=sizes.sum())
    sketches = np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), begins)
    runs = hashes[: 1 - RUN_WORDS].copy()
    for k in range(1, RUN_WORDS):
        runs = runs * np.uint64(_BASE) + hashes[k : len(hashes) - RUN_WORDS + 1 + k]
    runs = (runs ^ runs >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)  # so that the order says nothing about the words
    left = (begins + sizes)[line_of] - np.arange(len(hashes))  # words from here to the end of the line
    chosen = np.zeros(len(runs), dtype=bool)
    for neighbours, shortest, longest in CHOICES:
        able = (sizes >= shortest) & (sizes <= longest)
        if not able.any():
            continue
        many = len(runs) - neighbours + 1
        least = runs[:many].copy()
        for k in range(1, neighbours):
            np.minimum(least, runs[k : k + many], out=least)
        inside = able[line_of[:many]] & (left[:many] >= neighbours + RUN_WORDS - 1)
        for k in range(neighbours):
            chosen[k : k + many] |= inside & (runs[k : k + many] == least)
    at = np.flatnonzero(chosen)
    owner = line_of[at]
    return pd.DataFrame({"run": runs[at].view(np.int64), "line_hash": np.array(line_hashes)[owner], "words": sizes[owner].astype(np.int32), "sketch": sketches[owner].view(np.int64)})


def line_runs(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chosen runs of every long line. Lines repeated close by are passed over."""
    seen: set[int] = set()
    for batch in texts:
        lines, line_hashes, held = [], [], 0
        if len(seen) > LINES_REMEMBERED:
            seen = set()
        for text in batch["text"]:
            for line in (text or "").encode().split(b"\n"):
                words = line.split()
                if len(words) < LONG_WORDS or (line_hash := _hash(words)) in seen:
                    continue
                seen.add(line_hash)
                lines.append(words)
                line_hashes.append(line_hash)
                held += len(words)
                if held >= WORDS_AT_ONCE:
                    yield _chosen_runs(lines, line_hashes)
                    lines, line_hashes, held = [], [], 0
        if lines:
            yield _chosen_runs(lines, line_hashes)


def _with_text(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the ``line`` that stands there."""
    texts = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(F.struct("doc_id", "line_no").alias("place"), "line")
    return materialise(texts.join(broadcast_if_small(places), "place"), "lines")


def _near(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``line_hash`` of the pairs ``line_hash, partner_hash`` that are within the allowed edits."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_edits(x.encode().split(), y.encode().split()) for x, y in zip(a, b)], dtype=bool)

    partners = lines.select(F.col("line_hash").alias("partner_hash"), F.col("line").alias("partner_line"))
    return pairs.join(lines, "line_hash").join(partners, "partner_hash").where(near("line", "partner_line")).select("line_hash").distinct()


def _most_apart(words: Column, others: Column) -> Column:
    """By how much the word counts of two near lines of so many words differ at most, summed over all words.

    Replacing a word changes two counts by one, adding or dropping one changes a single count. Negative if the
    lengths alone are too far apart.
    """
    allowed = F.floor(F.least(words, others) / WORDS_AN_EDIT)
    return F.when(F.abs(words - others) <= allowed, 2 * allowed - F.abs(words - others)).otherwise(-1)


def class_counts(line: str) -> bytes:
    """How many words of a line fall into each of ``CLASSES`` classes, modulo 256."""
    classes = np.fromiter((xxh64_intdigest(word) % CLASSES for word in line.encode().split()), dtype=np.int64)
    return np.bincount(classes, minlength=CLASSES).astype(np.uint8).tobytes()


def _alike(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``pairs`` whose words, counted by class, differ by no more than ``most_apart``; order is not looked at.

    Counts take far less room than texts, and a difference of counts never exceeds that of the words themselves.
    """

    @F.pandas_udf("binary")
    def counted(line: pd.Series) -> pd.Series:
        return line.map(class_counts)

    @F.pandas_udf("long")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(side), dtype=np.uint8).reshape(-1, CLASSES) for side in (a, b))
        return pd.Series(np.abs((x - y).view(np.int8).astype(np.int64)).sum(axis=1))

    counts = materialise(lines.select("line_hash", counted("line").alias("counts")), "lines")
    partners = counts.select(F.col("line_hash").alias("partner_hash"), F.col("counts").alias("partner_counts"))
    alike = pairs.join(counts, "line_hash").join(partners, "partner_hash").where(apart("counts", "partner_counts") <= F.col("most_apart"))
    return alike.select("line_hash", "partner_hash")


def near_long_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``line_hash`` of every long line that is few edits away from an earlier one."""
    # shuffled once for both uses, as both read all columns and need no further filter; a semi-join would shuffle anew
    runs = docs.select("text").mapInPandas(line_runs, "run long, line_hash long, words int, sketch long").where("run is not null and line_hash is not null").repartition("run")
    lines = [F.min("line_hash").alias("low"), F.max("line_hash").alias("high"), F.min("words").alias("shortest"), F.max("words").alias("longest")]
    shared = runs.groupBy("run").agg(F.count("*").alias("owners"), *lines, F.bit_xor("sketch").alias("turned")).where("low < high")
    # most shared runs have two lines, which can be judged here
    shared = shared.where((F.col("owners") > 2) | (F.bit_count("turned") <= _most_apart(F.col("shortest"), F.col("longest")))).select("run")
    keyed = runs.join(shared.hint("shuffle_hash"), "run").distinct()

    def length_class(words: Column) -> Column:
        return F.floor(F.log((1 + 1 / WORDS_AN_EDIT) ** 2, words)).cast("int")

    owner = F.struct("place", "line_hash", "words", "sketch").alias("owner")
    members = materialise(keyed.join(distinct.select("line_hash", "place"), "line_hash").select("run", length_class(F.col("words")).alias("length_class"), owner), "lines")

    def near(pairs: DataFrame) -> DataFrame:
        most_apart = _most_apart(F.col("owner.words"), F.col("partner.words"))
        turned = F.bit_count(F.col("owner.sketch").bitwiseXOR(F.col("partner.sketch")))
        sides = [F.struct(f"{side}.place", f"{side}.line_hash").alias(side) for side in ("owner", "partner")]
        close = pairs.where(F.col("partner.place") < F.col("owner.place")).where(turned <= most_apart).select(*sides, most_apart.alias("most_apart"))
        close = materialise(close.distinct(), "lines")
        lines = _with_text(docs, close.select(F.explode(F.array("owner", "partner")).alias("line")).select("line.*").distinct())
        hashes = close.select(F.col("owner.line_hash").alias("line_hash"), F.col("partner.line_hash").alias("partner_hash"), "most_apart")
        return _near(_alike(hashes, lines), lines)

    earliest = members.groupBy("run", "length_class").agg(F.min("owner").alias("partner"))
    found = materialise(near(members.join(earliest, ["run", "length_class"])), "lines")
    rest = members.join(found.withColumnRenamed("line_hash", "found"), F.col("owner.line_hash") == F.col("found"), "left_anti")
    # a little wider than the edits allow, as logarithms are rounded
    reach = 1 + 1.01 / WORDS_AN_EDIT
    classes = F.sequence(length_class(F.col("owner.words") / reach), length_class(F.col("owner.words") * reach))
    return found.union(near(rest.withColumn("length_class", F.explode(classes)).join(members.withColumnRenamed("owner", "partner"), ["run", "length_class"])))


def near_short_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``line_hash`` of every short line that is one edit away from an earlier line.

    ``distinct`` has ``line_hash``, ``keys`` and the first ``place`` of every distinct line.
    """
    keyed = distinct.select("line_hash", F.posexplode("keys").alias("half", "hash"))
    shared = keyed.groupBy("hash").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high")).where("low < high").select("hash")
    # where one half is shared, the edit is in the other
    other = F.when(F.col("half") % 2 == 0, SECOND).otherwise(FIRST)
    hopeful = keyed.join(shared, "hash", "left_semi").groupBy("line_hash").agg(F.bit_or(other).alias("halves"))
    lines = _with_text(docs, materialise(distinct.join(hopeful, "line_hash").select("place", "line_hash", "halves"), "lines"))

    hashes = _neighbourhoods(lines).repartition("hash")  # once, for both uses
    earliest = hashes.groupBy("hash").agg(
        F.count("*").alias("owners"),
        *[F.min(F.when(F.col("kind") == kind, F.col("owner"))).alias(f"earliest_{kind}") for kind in (REPLACED, SHORTENED, WHOLE)],
    ).where("owners > 1")
    partner = (
        F.when(F.col("kind") == REPLACED, F.col(f"earliest_{REPLACED}"))
        .when(F.col("kind") == SHORTENED, F.col(f"earliest_{WHOLE}"))
        .otherwise(F.col(f"earliest_{SHORTENED}"))
    )
    pairs = (
        hashes.join(earliest, "hash").select("owner", partner.alias("partner"))
        .where("partner.place < owner.place").select(F.col("owner.line_hash").alias("line_hash"), F.col("partner.line_hash").alias("partner_hash")).distinct()
    )
    return _near(pairs, lines)


def repeated_places(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the numbers (from 0) of its lines that repeat an earlier line of the corpus."""
    lines = materialise(document_lines(docs).select("place", "line_hash", "keys"), "lines")
    distinct = lines.groupBy("line_hash").agg(F.min("place").alias("place"), F.any_value("keys").alias("keys"), F.count("*").alias("copies"))
    distinct = materialise(distinct, "lines")
    near = near_short_repeats(docs, distinct).union(near_long_repeats(docs, distinct)).distinct().withColumn("near", F.lit(True))
    repeated = distinct.join(near, "line_hash", "left").where("copies > 1 or near").select("line_hash", F.col("place").alias("first"), "near")
    later = lines.join(repeated, "line_hash").where("near or place <> first")
    return later.groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("line_nos"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and their number in the last column, ``cut_lines``."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, line_nos: pd.Series) -> pd.Series:
        return pd.Series(
            [t if t is None else "\n".join(line for k, line in enumerate(t.split("\n")) if k not in gone) for t, gone in zip(texts, line_nos.map(lambda x: set() if x is None else set(x)))],
            dtype=object,
        )

    repeated = broadcast_if_small(materialise(repeated_places(docs).select(F.col("doc_id").alias("repeated_id"), "line_nos"), "lines"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(repeated, F.col("doc_id") == F.col("repeated_id"), "left")
    touched = F.col("line_nos").isNotNull()
    # untouched texts are not sent through Python
    text = F.when(touched, cut(F.when(touched, F.col("row.text")), "line_nos")).otherwise(F.col("row.text"))
    return rows.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], F.coalesce(F.size("line_nos"), F.lit(0)).alias("cut_lines")
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their texts free of repeated lines."""
    return without_repeated_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
