"""Reading corpus tables, and writing intermediate results to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir
from cardwatch.sources.tables import table_path

# A word is a run of characters other than the ASCII blanks: space, tab, \n, \v, \f and \r.
# Python's ``bytes.split()`` cuts UTF-8 text at exactly the same characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\v\f\r"

# What is handed to Python at once. A batch is held several times over while it is passed on.
BATCH_SIZE = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Limits batches for Python functions by their size, as rows with whole texts can be of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, which holds each table as ``<name>.parquet``."""
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def materialise(df: DataFrame, name: str = "corpus") -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder, and read from there.

    Cuts the lineage, so later passes do not repeat the work and lost executors lose nothing.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
