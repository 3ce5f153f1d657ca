"""Passages of a text that repeat themselves, word by word, and texts with the repeats collapsed.

A run is a stretch of at least ``MIN_WORDS`` words in which every word equals the one a period before
it, over at least two periods, and which neither neighbour continues. All runs of a text are found,
whatever their period, by block convolution:

- At every scale, a power of two, the text is cut into blocks of that many words. Words stand for random
  numbers, and a convolution gives the sum of squared differences between a block and each place of the
  window behind it. Where the sum is zero, the block occurs again.
- The convolution is a number-theoretic transform, so sums are exact (modulo a prime). A run always holds a
  whole block of the scale that fits its period, so none is missed.
- The distance of such an occurrence is a possible period. From there the words themselves are compared to
  both sides, as far as they agree. A stretch that is found with several distances has the least as period.

Several texts are searched at once, as one sequence of words with a word of its own between every two.

Defined cases: NULL and blank texts have no words, so no runs, and collapse to an empty text; repeated rows
each get a row; a text of any length is searched whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12  # of a run
WORDS_AT_ONCE = 100_000  # texts are searched together up to about this many words

PRIME = 7 * 2**20 + 1  # has roots of unity for transforms of up to 2**20 numbers
GENERATOR = 3
WIDEST_BLOCK = 2**18  # a window is four blocks long
DIRECT = 32  # transforms up to this size are one matrix product
NUMBERS_AT_ONCE = 2**14  # few enough for a processor's cache


def _residues(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, nearest to zero. Exact for whole numbers up to 2**53."""
    multiple = x * (1 / PRIME)
    np.rint(multiple, out=multiple)
    multiple *= PRIME
    return np.subtract(x, multiple, out=multiple)


@lru_cache(maxsize=64)
def _roots(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """The root of unity for ``size``, to the power of row times column."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.empty(size)
    value = 1
    for k in range(size):
        powers[k] = value
        value = value * root % PRIME
    return _residues(powers[np.outer(np.arange(rows), np.arange(columns)) % size])


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row of ``x``; the inverse is not divided by the size."""
    rows, size = x.shape
    if size <= DIRECT:
        return _residues(x @ _roots(size, size, size, inverse))
    # as a grid: transform the columns, turn, transform the rows
    rest = size // DIRECT
    columns = x.reshape(rows, DIRECT, rest).swapaxes(1, 2).reshape(-1, DIRECT)
    grid = transform(columns, inverse).reshape(rows, rest, DIRECT)
    turned = _residues(grid * _roots(size, rest, DIRECT, inverse)).swapaxes(1, 2).reshape(-1, rest)
    return transform(turned, inverse).reshape(rows, DIRECT, rest).swapaxes(1, 2).reshape(rows, size)


def block_repeats(numbers: np.ndarray, at: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks that begin ``at`` occur again: the block and the distance of each occurrence.

    Searches the distances from ``nearest`` to ``nearest + 3 * block``. ``numbers`` go on for at least
    that far after the last block.
    """
    window = 4 * block
    sums = np.concatenate([[0.0], np.cumsum(_residues(numbers * numbers))])
    sums = _residues(sums[block:] - sums[:-block])  # of the squares of each block's length of numbers
    blocks, windows, totals = (sliding_window_view(*v) for v in ((numbers, block), (numbers, window), (sums, window - block + 1)))
    found_at, distances = [], []
    step = max(NUMBERS_AT_ONCE // window, 1)
    for some in (at[k : k + step] for k in range(0, len(at), step)):
        padded = np.zeros((len(some), window))
        padded[:, :block] = blocks[some]
        products = transform(_residues(transform(padded, inverse=True) * transform(windows[some + nearest])), inverse=True)[:, : window - block + 1]
        squares = sums[some, None] + totals[some + nearest]
        row, distance = np.nonzero(_residues(window * squares - 2 * products) == 0)
        found_at.append(some[row])
        distances.append(distance + nearest)
    return np.concatenate(found_at), np.concatenate(distances)


def _agreeing(words: np.ndarray, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row are equal from ``left`` and from ``right`` on, going by ``step``."""
    agreeing, ended = np.zeros(len(left), dtype=np.int64), np.zeros(len(left), dtype=bool)
    open_, width = np.arange(len(left)), 8
    while len(open_):
        for some in np.array_split(open_, len(open_) * width // 2**18 + 1):
            reach = step * (agreeing[some, None] + np.arange(width))
            # the first and the last word occur nowhere else, so comparisons end there
            a, b = (words[np.clip(side[some, None] + reach, 0, len(words) - 1)] for side in (left, right))
            equal = a == b
            ended[some] = ~equal.all(axis=1)
            agreeing[some] += np.where(ended[some], equal.argmin(axis=1), width)
        open_, width = open_[~ended[open_]], min(2 * width, 4096)
    return agreeing


def _extended(words: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int) -> dict[tuple[int, int], int]:
    """The runs around equal blocks, as ``(begin, end): period``."""
    runs: dict[tuple[int, int], int] = {}
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    while len(at):
        # neighbouring blocks that occur again at the same distance lie in the same stretch
        first = np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(at) != block)])
        start, period = at[first], distance[first]
        end = start + _agreeing(words, start, start + period, 1)
        begin = start - _agreeing(words, start - 1, start + period - 1, -1)
        whole = end - begin + period
        for k in np.flatnonzero((end > start) & (whole >= np.maximum(2 * period, MIN_WORDS))):
            stretch = int(begin[k]), int(end[k] + period[k])
            runs[stretch] = min(runs.get(stretch, stretch[1]), int(period[k]))
        left = ~first & (at >= end[np.cumsum(first) - 1])  # only after a sum that is zero by chance
        at, distance = at[left], distance[left]
    return runs


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """All runs ``(start, length, period)`` of every text, by start and period. Texts are arrays of word numbers."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    longest = int(lengths.max(initial=0))
    highest = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    pieces = [np.array([highest])]
    for k, text in enumerate(texts, start=1):
        pieces += [text, np.array([highest + k])]
    words = np.concatenate(pieces).astype(np.int64)
    begins = np.cumsum(lengths + 1) - lengths
    end_of_text = np.repeat(np.append(begins + lengths, 0), np.append(lengths + 1, 1))  # of the text at each place but the first
    length_of_text = np.repeat(np.append(lengths, 0), np.append(lengths + 1, 1))
    end_of_text, length_of_text = np.roll(end_of_text, 1), np.roll(length_of_text, 1)

    numbers = np.random.default_rng(7).integers(-(PRIME // 2), PRIME // 2, highest + len(texts) + 1).astype(float)[words]
    numbers = np.concatenate([numbers, np.zeros(2 * longest + 8 * MIN_WORDS)])
    runs: dict[tuple[int, int], int] = {}
    # the longest run known so far at each place, to pass over blocks that only show it again
    known_end, known_period = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    block = 2
    while longest >= max(4 * block - 2, MIN_WORDS):
        # this scale finds periods from 2 * block - 1 on, the first one all
        least = 2 * block - 1 if block > 2 else 1
        nearest = block if block > 2 else 1
        new: dict[tuple[int, int], int] = {}
        at = np.arange(0, len(words), block)
        at = at[length_of_text[at] >= max(2 * least, MIN_WORDS)]
        while len(at := at[at + max(nearest, least) + block <= end_of_text[at]]):
            again, distance = block_repeats(numbers, at, block, nearest)
            fresh = (again + distance + block > known_end[again]) | (distance % known_period[again] != 0)
            for stretch, period in _extended(words, again[fresh], distance[fresh], block).items():
                new[stretch] = min(period, new.get(stretch, period))
            if block < WIDEST_BLOCK:
                break
            nearest += 3 * block  # the widest blocks look through all later windows, too
        for (begin, end), period in sorted(new.items(), key=lambda r: r[0][1] - r[0][0]):
            if (begin, end) not in runs:
                runs[begin, end] = period
                shorter = known_end[begin:end] < end
                known_end[begin:end][shorter], known_period[begin:end][shorter] = end, period
        if block == WIDEST_BLOCK:
            break
        block *= 2

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (begin, end), period in sorted(runs.items(), key=lambda r: (r[0][0], r[1])):
        text = int(np.searchsorted(begins, begin, side="right")) - 1
        found[text].append((begin - int(begins[text]), end - begin, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def _searched(texts: list[str | None]) -> Iterator[tuple[list[int], list[int], list[int], str]]:
    """Starts, lengths and periods of the runs of every text, and the collapsed text."""
    split = [(t or "").encode().split() for t in texts]
    numbers, _ = pd.factorize(np.array([w for words in split for w in words] + [b""], dtype=object))
    for words, runs in zip(split, find_runs(np.split(numbers[:-1], np.cumsum([len(w) for w in split])[:-1]))):
        starts, lengths, periods = (list(v) for v in zip(*runs)) if runs else ([], [], [])
        yield starts, lengths, periods, collapse(words, runs)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (``start, length, period`` in words, by start and period) and the ``collapsed`` text."""

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # a word takes six characters or more, with the space after it
            group = (batch.str.len().fillna(0).cumsum() // (6 * WORDS_AT_ONCE)).to_numpy()
            parts = np.split(batch.to_numpy(), np.flatnonzero(np.diff(group)) + 1)
            rows = [row for texts in parts for row in _searched(texts.tolist())]
            yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    found = docs.select("doc_id", search("text").alias("f"))
    return found.select("doc_id", F.arrays_zip("f.start", "f.length", "f.period").alias("runs"), "f.collapsed")


def _longest(runs: Column) -> Column:
    """The longest run, of equally long ones the first, with the least period; NULL if there is none."""
    return F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))


def run_digest(docs: DataFrame) -> DataFrame:
    """For every document the number of runs, its longest run, and checksums of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("longest", _longest(F.col("runs")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    period = -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
