"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers bind these schemas so that a changed file layout fails fast instead of
silently changing types.
"""

from pyspark.sql import types as T

CARD_TRX = T.StructType(
    [
        T.StructField("trx_id", T.StringType()),
        T.StructField("atm_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("trx_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

ATM_SITES = T.StructType(
    [
        T.StructField("atm_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("town", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TRX_FILE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The printed part of a transaction: what an alert carries for each side of a pair.
TRX_FIELDS = ["trx_id", "atm_id", "card_id", "card_type", "amount", "trx_time"]

TRX_STRUCT = T.StructType([f for f in CARD_TRX.fields if f.name in TRX_FIELDS])

PAIR = T.StructType(
    [
        T.StructField("pair_id", T.StringType()),
        T.StructField("t1", TRX_STRUCT),
        T.StructField("t2", TRX_STRUCT),
        T.StructField("time_diff_min", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
    ]
)

PAIR_COLUMNS = [f.name for f in PAIR.fields]

TABLES = {
    "card_trx": CARD_TRX,
    "atm_sites": ATM_SITES,
    "trx_file_lines": TRX_FILE_LINES,
    "trx_feed_lines": TRX_FILE_LINES,
    "atm_file_lines": TEXT_LINES,
    "note_lines": TEXT_LINES,
}
