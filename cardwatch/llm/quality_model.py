"""A document quality classifier: histogram gradient-boosted trees over document statistics.

Spark measures every document once. The trees are fitted on the driver to a bounded sample of
labelled documents (``SAMPLE_ROWS``), on features cut into at most 64 bins, and flattened into
arrays, so that a task scores a whole batch of rows by a few numpy look-ups per tree level.

Defined cases: NULL and empty texts have all-zero statistics and get a score like any other;
repeated rows get equal scores; without labelled rows of both kinds every score is the share of
good labels (0.5 without any label); an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import materialise, read_corpus
from cardwatch.llm.text_stats import text_counts

SAMPLE_ROWS = 20_000
BINS = 64
TREES = 60
DEPTH = 4
LEARNING_RATE = 0.15
L2 = 1.0
GOOD_FROM = 0.3


def document_statistics(text: str | None) -> list[float]:
    """What the classifier sees of a text. Shares are relative to the words or characters."""
    text = text or ""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = text_counts(text)
    words, chars = max(n_words, 1), max(len(text), 1)
    distinct = len(set(text.split()))
    return [
        math.log1p(n_words), word_chars / words, n_symbols / words, n_dup_lines / (text.count("\n") + 1), n_repeat / words,
        distinct / words, sum(map(text.count, ".!?")) / words, text.count("!") / words, text.count(",") / words,
        sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / chars, sum(map(text.count, "0123456789")) / chars, text.count("\n") / words,
    ]


def statistics(text: Column) -> Column:
    """``document_statistics`` of a text column, as an array."""

    @F.pandas_udf("array<double>")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([document_statistics(t) for t in batch], dtype=object)

    return compute(text)


@dataclass
class Trees:
    """Boosted trees as arrays: node ``k`` of a tree has the children ``2k + 1`` and ``2k + 2``."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; rows above it go right
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < len(feature):  # all rows stand on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Logistic boosting; each tree is grown a level at a time from histograms of the gradients."""
    share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.5
    start = math.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        trees = 0
    inner = 2**depth - 1
    model = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not trees:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    n_features, total = x.shape[1], np.full(len(x), start)
    cells = binned + BINS * np.arange(n_features)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (n_features * BINS) + cells).ravel()
            g, h = (
                np.bincount(cell, np.repeat(w, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(axis=2)
                for w in (gradient, curvature)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g**2 / (all_h + L2)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(width, -1).max(axis=1) > 1e-9):
                f, b = divmod(int(best[k]), BINS)
                model.feature[t, first + k], model.threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        value = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + L2)
        model.value[t] = LEARNING_RATE * value
        total += model.value[t][leaf]
    return model


def fit_quality(measured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fits the trees to at most ``sample_rows`` labelled rows, chosen by a hash of their ids."""
    known = labels.where("quality is not null").select(F.col("doc_id").alias("label_id"), "quality")
    rows = (
        measured.join(known, measured["doc_id"] == known["label_id"])
        .select("statistics", "quality", F.xxhash64("doc_id").alias("h"), "doc_id")
        .orderBy("h", "doc_id").limit(sample_rows).select("statistics", "quality").collect()
    )
    x = np.array([r["statistics"] for r in rows], dtype=float).reshape(len(rows), len(document_statistics("")))
    return fit_trees(x, np.array([r["quality"] for r in rows], dtype=float))


def score_documents(measured: DataFrame, model: Trees) -> DataFrame:
    """``measured`` with the column ``score``, the estimated chance that a document is good."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(batch.to_numpy())) if len(batch) else [], dtype=float)

    return measured.withColumn("score", score("statistics"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by checksum of its id, is kept from training to measure the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out ones."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    measured = materialise(docs.select("doc_id", statistics(docs["text"]).alias("statistics")))
    model = fit_quality(measured, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(measured, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
