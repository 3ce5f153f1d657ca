"""Word and character counts. The lines are made up for the test."""

from pyspark.sql import functions as F

from cardwatch.operators import words as W
from tests.helpers import lines_table

LINES = ["red fox  red ", "", " Red fox,", "   ", "fox see", "see see"]


def _lines(spark):
    return lines_table(spark, LINES).drop("received_at")


def test_word_counts(spark):
    got = {r.word: r["count"] for r in W.word_count(_lines(spark)).collect()}
    assert got == {"": 3, "see": 3, "red": 2, "fox": 2, "Red": 1, "fox,": 1}


def test_character_counts_at_thresholds(spark):
    chars2, counts = W.frequent_word_chars(_lines(spark), 2)
    assert {r.ch: r["count"] for r in chars2.collect()} == {"e": 3, "d": 1, "f": 1, "o": 1, "r": 1, "s": 1, "x": 1}
    chars3, _ = W.frequent_word_chars(_lines(spark), 3)
    assert {r.ch: r["count"] for r in chars3.collect()} == {"e": 2, "s": 1}
    assert counts.agg(F.sum("count")).first()[0] == 12


def test_tabs_and_characters_beyond_the_basic_plane(spark):
    lines = lines_table(spark, ["a\tb a\tb", "\U0001d11eé"]).drop("received_at")
    got = {r.word: r["count"] for r in W.word_count(lines).collect()}
    assert got == {"a\tb": 2, "\U0001d11eé": 1}
    chars = {r.ch: r["count"] for r in W.char_count(W.word_count(lines).select("word")).collect()}
    assert chars == {"a": 1, "\t": 1, "b": 1, "\U0001d11e": 1, "é": 1}


def test_counts_per_file_sum_to_the_total(spark):
    a = lines_table(spark, LINES, "a.txt").drop("received_at")
    b = lines_table(spark, LINES[:3], "b.txt").drop("received_at")
    both = a.union(b)
    total = {r.word: r["count"] for r in W.word_count(both).collect()}
    per_file = W.word_count_by_file(both).groupBy("word").agg(F.sum("count").alias("c"))
    assert {r.word: r.c for r in per_file.collect()} == total


def test_top_words_ties_broken_by_word(spark):
    got = [(r.rank, r.word, r["count"]) for r in W.top_words(W.word_count(_lines(spark)), 3).collect()]
    assert got == [(1, "", 3), (2, "see", 3), (3, "fox", 2)]
