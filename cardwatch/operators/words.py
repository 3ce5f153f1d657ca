"""Word and character frequencies of free text.

A line gives its words as a split at single spaces does: an empty line gives one empty word, a line of
only spaces gives none, otherwise trailing spaces are stripped and the line is split at every
single space, keeping leading and inner empty words. Case, tabs and punctuation stay part of the
words. Counting is a grouped aggregation with map-side partial counts, so the shuffle carries at
most one row per distinct word per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import code_points, line_has_words, line_words


def tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence (column ``word``), with the ``keep`` columns of its line."""
    return lines.where(line_has_words(F.col("value"))).select(*keep, F.explode(line_words(F.col("value"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct word."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each word within each file."""
    return tokens(lines, keep=("file_name",)).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words(counts: DataFrame, threshold: int = 2) -> DataFrame:
    """Words whose count is at least ``threshold``."""
    return counts.where(F.col("count") >= F.lit(int(threshold)))


def char_count(vocabulary: DataFrame) -> DataFrame:
    """Characters (code points) of a set of distinct words, each word counted once however frequent."""
    chars = vocabulary.select(F.explode(code_points(F.col("word"))).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("count"))


def frequent_word_chars(lines: DataFrame, threshold: int = 2) -> tuple[DataFrame, DataFrame]:
    """Character counts of the words occurring at least ``threshold`` times, and the full word counts."""
    counts = word_count(lines)
    return char_count(frequent_words(counts, threshold).select("word")), counts


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties broken by the word; a bounded top-n, then ranked."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")
