"""Tokenisation of text lines into words and of words into characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_has_words(value: Column) -> Column:
    """False only for a non-empty line made of spaces (U+0020) alone, which yields no word."""
    return (value == F.lit("")) | (F.rtrim(value) != F.lit(""))


def line_words(value: Column) -> Column:
    """Words of a line: trailing spaces stripped, then a split at every single space.

    Leading and inner empty words are kept (a double space yields ''), an empty line yields one
    empty word, and tabs, punctuation and case stay part of the words. Apply only where
    ``line_has_words`` holds.
    """
    return F.split(F.rtrim(value), " ", -1)


def code_points(word: Column) -> Column:
    """The Unicode code points of a word, one string each; the empty word has none."""
    return F.regexp_extract_all(word, F.lit("(?s)."), 0)
