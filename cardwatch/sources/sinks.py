"""Writers for tables and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, out_dir: str) -> None:
    """Write a one-column ``value`` DataFrame as text part files, no header.

    Fails without writing anything if ``out_dir`` already exists, so an earlier result is never
    overwritten or mixed with a new one.
    """
    lines.select("value").write.mode("errorifexists").text(out_dir)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Write a DataFrame as a Parquet table.

    With ``mode="overwrite"`` and ``partition_by`` set, only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), which makes re-running one day's load idempotent.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
