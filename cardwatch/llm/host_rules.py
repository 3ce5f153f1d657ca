"""Quality rules judged per document and per host.

Every document is measured on its whole text. Rule failures are then counted per host (the
document's ``source``), each host's failure rate is shrunk towards the corpus by a beta prior
fitted to all hosts, and a host whose shrunk rate is over ``HOST_LIMIT`` is rejected with all its
documents. A small host thus needs much stronger evidence than a large one. On accepted hosts only
the documents that break a rule themselves go.

Defined cases: a NULL or blank text has no words and fails; documents without a source form a host
of their own; repeated rows each count and each get a row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import bound_batches, materialise, read_corpus
from cardwatch.llm.text_stats import text_counts
from cardwatch.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_100_WORDS = 30
HOST_LIMIT = 0.5
# The prior counts as many documents at least, however much the hosts differ.
MIN_PRIOR_DOCS = 10.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text: Column) -> Column:
    """The ``COUNTS`` of a text column, as a struct."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_counts(t) for t in batch], columns=COUNTS, dtype="int64")

    return compute(text)


def base_failed(counts: Column) -> Column:
    """Too few words, or most words in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def rule_failed(counts: Column) -> Column:
    """A failure of the base rules, or text littered with symbols."""
    return base_failed(counts) | (100 * counts["n_symbols"] > MAX_SYMBOLS_PER_100_WORDS * counts["n_words"])


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution whose mean and variance match the hosts' failure rates.

    The variance that small samples add by chance is taken off first. Hosts that hardly differ get
    a strong prior, which counts as a million documents at most.
    """
    rate = F.col("failed") / F.col("docs")
    row = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("docs")).alias("per_doc")).first()
    if row["mean"] is None:
        return 1.0, 1.0
    mean = min(max(row["mean"], 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean) * row["per_doc"]
    weight = min(max(mean * (1 - mean) / max(row["var"] - chance, 1e-9) - 1, MIN_PRIOR_DOCS), 1e6)
    return mean * weight, (1 - mean) * weight


def rejected_hosts(judged: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Hosts whose shrunk failure rate is over ``limit``. ``judged`` has ``source`` and ``failed``."""
    hosts = materialise(judged.groupBy("source").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failed")))
    a, b = beta_prior(hosts)
    shrunk = (F.col("failed") + a) / (F.col("docs") + a + b)
    return hosts.where(shrunk > limit).select(F.col("source").alias("bad_host"), F.lit(True).alias("host_rejected"))


def judge_documents(docs: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Per document its counts, whether it fails the base rules, and whether it is kept."""
    measured = materialise(docs.select("doc_id", "source", measure(docs["text"]).alias("counts")))
    judged = measured.select("*", base_failed(F.col("counts")).alias("base_failed"), rule_failed(F.col("counts")).alias("failed"))
    bad = broadcast_if_small(rejected_hosts(judged, limit))
    return judged.join(bad, judged["source"].eqNullSafe(bad["bad_host"]), "left").select(
        "doc_id", "counts.*", "base_failed", (~F.col("failed") & F.col("host_rejected").isNull()).alias("kept")
    )


def good_documents(docs: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns.

    The texts are measured again instead of being joined to the verdicts, which would shuffle them.
    """
    bound_batches(docs.sparkSession)
    failed = rule_failed(measure(docs["text"]))
    bad = broadcast_if_small(rejected_hosts(docs.select("source", failed.alias("failed")), limit))
    return docs.where(~failed).join(bad, docs["source"].eqNullSafe(bad["bad_host"]), "left_anti")


def host_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for every document."""
    return judge_documents(read_corpus(spark, data_dir, "documents"))
