"""From raw documents to packed training sequences: the corpus pipeline.

Every stage takes the session, the documents that the stage before it kept, and the folder of
tables. Its result is written to the shared folder before the next stage reads it, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.host_rules import good_documents
from cardwatch.llm.line_dedup import without_repeated_lines
from cardwatch.llm.mixing import mixed_documents
from cardwatch.llm.packing import packed_documents
from cardwatch.llm.simhash import distinct_documents
from cardwatch.llm.tables import WORD_PATTERN, materialise, read_corpus


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules of their text and host keep."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those left without text go."""
    cut = without_repeated_lines(docs).where((F.col("cut_lines") == 0) | F.col("text").rlike(WORD_PATTERN))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return distinct_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents and their places in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
