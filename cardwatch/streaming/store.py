"""The rows that a windowed stream job has taken in, kept so that a batch finds its neighbours in time quickly.

Rows near the newest one lie in one small folder, which every batch writes anew from the one before. Rows
that have fallen behind move to an archive, divided by periods of time. Only a late row makes a batch read
there, and only in its own periods. So the work of a batch does not grow with the history, and still no row
is ever too late to count.

    arrived/<batch>                       rows of one batch
    recent/<batch>                        rows near the newest one, as that batch left them
    archive/period=<p>/archived_by=<b>    all others
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD_SECONDS = 6 * 3600

_ID = T.StructType([T.StructField("batch", T.LongType()), T.StructField("row", T.LongType())])


def _folder(spark: SparkSession, path: str):
    """A folder's file system and path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _folder(spark, path)
    return fs.exists(folder)


def _period(micros: Column) -> Column:
    return F.floor(micros / F.lit(PERIOD_SECONDS * 1_000_000))


class RowStore:
    """Stored rows under ``path``, near each other if their ``time_col`` is less than ``reach_s`` seconds apart.

    A batch that is replayed after a failure replaces what it wrote. A job that starts anew, without its
    checkpoint, needs a new folder. A single row from far in the future is harmless but slow: all rows after it
    count as late.
    """

    def __init__(self, path: str, time_col: str, reach_s: int):
        self.path, self.time_col, self.reach = path, time_col, reach_s * 1_000_000
        self.passing: dict[str, int] = {}  # folders of this run, and the batch from which on they are not needed

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return its rows and all earlier ones near them.

        Added are ``_id``, unique to each row, and ``_new``, true for the rows of this batch. Rows without a
        time lie in no window and are left out. Further rows than the near ones may be among the returned.
        """
        spark, time = batch.sparkSession, F.unix_micros(self.time_col)
        self._tidy(spark, batch_id)
        schema = T.StructType([*batch.schema.fields, T.StructField("_id", _ID)])

        def stored(folder: str, new: bool) -> DataFrame:
            return spark.read.schema(schema).parquet(folder).withColumn("_new", F.lit(new))

        arrived = self._passing("arrived", batch_id, batch_id + 1)
        row_id = F.struct(F.lit(batch_id).cast("long").alias("batch"), F.monotonically_increasing_id().alias("row"))
        batch.where(F.col(self.time_col).isNotNull()).withColumn("_id", row_id).write.mode("overwrite").parquet(arrived)
        rows, recent = stored(arrived, True), f"{self.path}/recent/{batch_id - 1}"
        if _exists(spark, recent):
            rows = rows.union(stored(recent, False))

        ends = rows.agg(F.min(time), F.max(time), F.min(F.when(F.col("_new"), time)), F.max(F.when(~F.col("_new"), time))).first()
        earliest, newest, first_new, newest_before = ends
        keep_from = 0 if newest is None else newest - 2 * self.reach
        next_recent = self._passing("recent", batch_id, batch_id + 2)
        rows.where(time >= keep_from).drop("_new").write.mode("overwrite").parquet(next_recent)
        near = rows
        if None not in (first_new, newest_before) and first_new < newest_before - self.reach:
            late = rows.where(F.col("_new") & (time < newest_before - self.reach))
            near = rows.union(self._archived(spark, schema, late, batch_id))
        if earliest is not None and earliest < keep_from:
            behind = rows.where(time < keep_from).drop("_new").withColumns({"period": _period(time), "archived_by": F.lit(batch_id)})
            behind.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period", "archived_by").parquet(f"{self.path}/archive")
        return near

    def _archived(self, spark: SparkSession, schema: T.StructType, late: DataFrame, batch_id: int) -> DataFrame:
        """The archived rows of earlier batches in the periods of late rows."""
        time, archive = F.unix_micros(self.time_col), f"{self.path}/archive"
        periods = late.select(F.explode(F.sequence(_period(time - self.reach), _period(time + self.reach))).alias("period")).distinct()
        folders = [f for r in periods.collect() if _exists(spark, f := f"{archive}/period={r['period']}")]
        if not folders:
            return spark.createDataFrame([], schema).withColumn("_new", F.lit(False))
        full = T.StructType([*schema.fields, T.StructField("period", T.LongType()), T.StructField("archived_by", T.LongType())])
        found = spark.read.schema(full).option("basePath", archive).parquet(*folders)
        return found.where(F.col("archived_by") < batch_id).drop("period", "archived_by").withColumn("_new", F.lit(False))

    def _passing(self, kind: str, batch_id: int, until: int) -> str:
        folder = f"{self.path}/{kind}/{batch_id}"
        self.passing[folder] = until
        return folder

    def _tidy(self, spark: SparkSession, batch_id: int) -> None:
        """Removes folders of this run that no batch from this one on can need, replayed or not."""
        for folder in [f for f, until in self.passing.items() if until <= batch_id]:
            fs, path = _folder(spark, folder)
            fs.delete(path, True)
            del self.passing[folder]
