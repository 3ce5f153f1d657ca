"""Stream sources: transaction rows, raw transaction lines, and a live socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.sources import lines as L


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source wants a folder or a glob; a single file is turned into a glob matching just it.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{") or not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def transaction_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed transaction rows (``card_trx`` layout, with ``arrival_time``) read as a stream."""
    reader = spark.readStream.schema(schemas.CARD_TRX)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transaction lines (``trx_file_lines`` layout) read as a stream."""
    reader = spark.readStream.schema(schemas.TRX_FILE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Transaction lines from a live TCP socket, stamped on arrival, as the deployed job receives them.

    The socket source is not replayable, so a restarted query cannot recover lines it lost; use a
    file or message-queue source where exactly-once output matters.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(
        F.lit("socket").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        "value",
        F.current_timestamp().alias("received_at"),
    )


def typed_line_stream(lines: DataFrame) -> DataFrame:
    """Every line judged alone: typed columns, ``arrival_time`` and the ``reason`` it is malformed.

    A stream cannot reject whole files (a file may still be arriving), so each malformed line is
    diverted on its own. Well-formed lines have ``reason`` NULL.
    """
    checked = L.transaction_line_checks(lines)
    return checked.select(
        "file_name",
        "line_no",
        "value",
        "reason",
        F.get("_f", 0).alias("trx_id"),
        F.get("_f", 1).alias("atm_id"),
        F.get("_f", 2).alias("card_id"),
        F.get("_f", 3).alias("card_type"),
        F.get("_f", 4).try_cast("double").alias("amount"),
        F.col("_t").alias("trx_time"),
        F.col("received_at").alias("arrival_time"),
    )
