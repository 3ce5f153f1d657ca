"""Word and character frequency reports over the free-text table ``note_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import words as W
from cardwatch.operators.sketches import distinct_estimate, heavy_hitter_words
from cardwatch.sources import read_table, read_text_lines

from pyspark.sql import functions as F


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_lines")


def scan_text_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line unchanged, empty and space-only lines included."""
    return _notes(spark, data_dir).select("file_name", "line_no", "value")


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word."""
    return W.word_count(_notes(spark, data_dir))


def frequent_words_report(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    """Words occurring at least ``threshold`` times."""
    return W.frequent_words(W.word_count(_notes(spark, data_dir)), threshold)


def char_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of the whole distinct vocabulary, each word counted once."""
    return W.char_count(W.word_count(_notes(spark, data_dir)).select("word"))


def frequent_word_chars_report(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    """Characters of the vocabulary of words occurring at least ``threshold`` times."""
    chars, _ = W.frequent_word_chars(_notes(spark, data_dir), threshold)
    return chars


def run_frequent_word_chars(spark: SparkSession, text_path: str, threshold: int = 2) -> tuple[DataFrame, DataFrame]:
    """From raw text files: (character counts of the frequent vocabulary, full word counts)."""
    return W.frequent_word_chars(read_text_lines(spark, text_path), threshold)


def top_words_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ranked."""
    return W.top_words(W.word_count(_notes(spark, data_dir)), n)


def word_count_by_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per file."""
    return W.word_count_by_file(_notes(spark, data_dir))


def approx_top_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words (at least 0.1% of all words) with bounded-memory summaries."""
    return heavy_hitter_words(W.tokens(_notes(spark, data_dir)))


def approx_distinct_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of words and a sketch estimate of the number of distinct words."""
    words = W.tokens(_notes(spark, data_dir))
    return words.agg(F.count(F.lit(1)).alias("words"), distinct_estimate("word", 16).alias("distinct_words"))
