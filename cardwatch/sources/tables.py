"""Typed readers for the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema; nothing is inferred."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
