"""Raw text files as a line table ``(file_name, line_no, value)``.

Line numbers are assigned without a per-file task: each input split counts its lines, a small
per-file running sum over the split counts gives every split its first line number, and each line
adds its position within the split. A huge file is therefore numbered by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators.joins import broadcast_if_small


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, kept exactly as stored, with its 1-based number.

    ``file_name`` is the whole path, as files in different folders may share a name.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first_pos")
    )
    w = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(w), F.lit(0)))
    blocks = broadcast_if_small(blocks.select("file_path", "block_start", "_before", "_first_pos"))
    numbered = raw.join(blocks, ["file_path", "block_start"])
    line_no = F.col("_before") + (F.col("_pos") - F.col("_first_pos")) + 1
    return numbered.select(F.col("file_path").alias("file_name"), line_no.cast("long").alias("line_no"), "value")
