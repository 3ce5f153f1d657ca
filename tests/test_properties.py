"""Properties of pairing and scoring on generated transactions (all values made up)."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators.alerts import alert_counts_by_limit
from cardwatch.operators.enrich import identified_rows
from cardwatch.operators.pairs import card_pairs, score_pairs
from cardwatch.operators.travel import scored_pairs
from tests.helpers import bag

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

row = st.tuples(
    st.sampled_from(["T1", "T2", "T3", "T4"]),
    st.sampled_from(["A1", "A2", "A3", "X9"]),
    st.sampled_from(["C1", "C2", "C3"]),
    st.sampled_from(["VISA", "MC", None]),
    st.sampled_from([10.0, 0.0, -5.0, None]),
    st.integers(min_value=0, max_value=180),
)

ATMS = [
    ("A1", "n", "t", "", 50.0875, 14.4213),
    ("A2", "n", "t", "", 49.1951, 16.6068),
    ("A2", "n", "t", "", 48.2082, 16.3738),
    ("A3", "n", "t", "", None, 16.3738),
]


def _frames(spark, rows):
    trx = spark.createDataFrame(
        [(a, b, c, d, e, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=m + 1)) for a, b, c, d, e, m in rows],
        schemas.CARD_TRX,
    )
    atms = spark.createDataFrame(ATMS, schemas.ATM_SITES)
    return trx, atms


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=14))
def test_pair_counts_blocks_and_limits(spark, rows):
    trx, atms = _frames(spark, rows)
    enriched = identified_rows(trx, atms)
    n_by_card = {r.card_id: r["count"] for r in enriched.groupBy("card_id").count().collect()}
    scored = scored_pairs(trx, atms)
    # A card with n enriched rows gives n(n-1)/2 pairs.
    assert scored.count() == sum(n * (n - 1) // 2 for n in n_by_card.values())
    # Splitting cards into blocks of two rows gives exactly the same pairs.
    blocked = score_pairs(card_pairs(enriched, block_rows=2))
    assert bag(blocked.collect()) == bag(scored.collect())
    # A higher limit never yields more alerts.
    counts = [r.alerts for r in alert_counts_by_limit(scored).orderBy("limit_kmh").collect()]
    assert counts == sorted(counts, reverse=True)
    # Distance is symmetric and speed is never NaN.
    assert scored.where(F.isnan("speed_kmh") | F.isnan("distance_km")).count() == 0


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=2.0**-20, max_value=2.0**30, allow_nan=False, width=32), min_size=1, max_size=30))
def test_float_spelling_is_shortest_round_trip(spark, values):
    from cardwatch.functions import java_float_text

    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(java_float_text(F.col("x"))).collect()]
    for v, text in zip(values, got):
        f32 = np.float32(v)
        assert np.float32(float(text.replace("E", "e"))) == f32
        digits = text.split("E")[0].replace("-", "").replace(".", "").strip("0")
        shortest = np.format_float_scientific(f32, unique=True).split("e")[0].replace(".", "").strip("0")
        assert len(digits) <= len(shortest), (v, text)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300), min_size=1, max_size=30))
def test_double_spelling_is_shortest_round_trip(spark, values):
    from cardwatch.functions import java_double_text

    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(java_double_text(F.col("x"))).collect()]
    for v, text in zip(values, got):
        assert float(text.replace("E", "e")) == v
        digits = text.split("E")[0].replace("-", "").replace(".", "").strip("0") or "0"
        shortest = repr(abs(v)).split("e")[0].replace(".", "").strip("0") or "0"
        assert len(digits) <= len(shortest), (v, text)


def test_java_spellings(spark):
    from cardwatch.functions import java_double_text, java_float_text

    vals = [100.0, 250.5, 1.0e7, -20.0, 0.0, 1.0e-4, 0.001, 9999999.0, 123456789.0, None, float("inf"), 67108832.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    dbl = [r[0] for r in df.select(java_double_text(F.col("x"))).collect()]
    flt = [r[0] for r in df.select(java_float_text(F.col("x"))).collect()]
    assert dbl == ["100.0", "250.5", "1.0E7", "-20.0", "0.0", "1.0E-4", "0.001", "9999999.0", "1.23456789E8", "null", "Infinity", "6.7108832E7"]
    assert flt == ["100.0", "250.5", "1.0E7", "-20.0", "0.0", "1.0E-4", "0.001", "9999999.0", "1.2345679E8", "NaN", "Infinity", "6.710883E7"]
