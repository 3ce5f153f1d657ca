"""Helpers shared by the tests: building small tables and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from cardwatch import schemas


def lines_table(spark, lines, file_name="f.txt", received=None):
    """A line table (file_name, line_no, value, received_at) holding ``lines`` in order."""
    base = received or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(file_name, i + 1, v, base + dt.timedelta(seconds=i)) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TRX_FILE_LINES)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 3) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir, tables=("card_trx", "atm_sites", "trx_file_lines", "trx_feed_lines", "atm_file_lines", "note_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def same_as_sql(df, con, sql):
    """(spark bag, duckdb bag, spark columns, duckdb columns)."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return bag(df.collect()), bag(rel.fetchall()), df.columns, cols
