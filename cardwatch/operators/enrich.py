"""Attaching machine records to transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from cardwatch.session import shared_dir

ATM_COLUMNS = ["name", "town", "address", "latitude", "longitude"]


def enrich_with_atm(trx: DataFrame, atms: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left outer join of transactions to the registry on ``atm_id`` (exact, case-sensitive).

    A transaction matching k registry rows appears k times; one matching none appears once with
    NULL machine columns. The registry is broadcast when its checked size allows, so the large,
    skewed transaction side (one airport machine takes a tenth of all rows) is never shuffled.
    """
    registry = broadcast_if_small(atms.select("atm_id", *ATM_COLUMNS), broadcast_max_rows)
    return trx.join(registry, "atm_id", "left").select(*trx.columns, *ATM_COLUMNS)


def _has_file_position(df: DataFrame) -> bool:
    try:
        df.select("_metadata.row_index", "_metadata.file_path")
        return True
    except AnalysisException:
        return False


def with_row_identity(df: DataFrame, name: str, id_cols: Sequence[str] | None = None) -> DataFrame:
    """``df`` with a column ``name`` unique to each row, for telling repeated rows apart.

    Preference order: the given unique key columns; ``(file_name, line_no)`` of rows parsed from
    line tables; the row's position in its Parquet file (``_metadata``), which is deterministic,
    so re-executed tasks and both sides of a self-join agree. Any other DataFrame is first
    checkpointed to the shared checkpoint folder, which cuts its lineage, so the positional ids
    given afterwards stay the same when a lost task is recomputed.
    """
    if id_cols:
        return df.withColumn(name, F.struct(*[F.col(c) for c in id_cols]))
    if "file_name" in df.columns and "line_no" in df.columns:
        return df.withColumn(name, F.struct(F.xxhash64("file_name"), F.col("file_name"), F.col("line_no")))
    if _has_file_position(df):
        return df.withColumn(name, F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")))
    shared_dir(df.sparkSession)
    stable = df.checkpoint(eager=True)
    return stable.withColumn(name, F.struct(F.lit(0), F.monotonically_increasing_id()))


def identified_rows(
    trx: DataFrame,
    atms: DataFrame,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    trx_key: Sequence[str] | None = None,
    atm_key: Sequence[str] | None = None,
) -> DataFrame:
    """Enriched rows carrying a unique identity ``row_id`` = (transaction row, registry row).

    Inputs are bags: ids repeat and whole rows repeat, so pairing needs a positional identity.
    A transaction joined to two registry records becomes two distinct rows, which is what lets it
    pair with itself. ``trx_key``/``atm_key`` name unique key columns when the inputs have them.
    """
    t = with_row_identity(trx, "_trx_row", trx_key)
    a = with_row_identity(atms, "_atm_row", atm_key).select("atm_id", "latitude", "longitude", "_atm_row")
    a = broadcast_if_small(a, broadcast_max_rows)
    joined = t.join(a, "atm_id", "left")
    return joined.withColumn(
        "row_id", F.struct(F.col("_trx_row").alias("t"), F.col("_atm_row").alias("a"))
    ).drop("_trx_row", "_atm_row")
