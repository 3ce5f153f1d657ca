"""Bounded-memory estimates meet their stated error bounds against exact answers."""

from collections import Counter

from pyspark.sql import functions as F

from cardwatch.operators import words as W
from cardwatch.plans import quality, text, travel
from cardwatch.sources import read_table


def test_heavy_hitters(spark, data_root):
    sf = f"{data_root}/sf0.01"
    exact = {r.word: r["count"] for r in W.word_count(read_table(spark, sf, "note_lines")).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in text.approx_top_words_report(spark, sf).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n
        assert exact[w] <= est <= exact[w] + 0.0005 * n


def test_heavy_hitters_with_many_small_tasks(spark, data_root):
    from cardwatch.operators.sketches import heavy_hitter_words

    words = W.tokens(read_table(spark, f"{data_root}/sf0.01", "note_lines")).repartition(13)
    exact = Counter(r.word for r in words.collect())
    n = sum(exact.values())
    got = {r.word: r.est_count for r in heavy_hitter_words(words, support=0.01, error=0.005).collect()}
    assert {w for w, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[w] <= e <= exact[w] + 0.005 * n for w, e in got.items())


def test_distinct_words(spark, data_root):
    sf = f"{data_root}/sf0.01"
    r = text.approx_distinct_words_report(spark, sf).first()
    exact = W.word_count(read_table(spark, sf, "note_lines"))
    assert r.words == exact.agg(F.sum("count")).first()[0]
    assert abs(r.distinct_words - exact.count()) <= 0.02 * exact.count()


def test_distinct_cards_per_machine(spark, data_root):
    sf = f"{data_root}/sf0.01"
    exact = {
        r.atm_id: (r.n, r.c)
        for r in read_table(spark, sf, "card_trx").groupBy("atm_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("card_id").alias("c")).collect()
    }
    for r in quality.approx_distinct_cards_per_atm_report(spark, sf).collect():
        n, c = exact[r.atm_id]
        assert r.trx_rows == n
        if c <= 100:
            assert r.est_cards == c
        else:
            assert abs(r.est_cards - c) <= 0.05 * c


def test_speed_quantiles(spark, data_root):
    sf = f"{data_root}/sf0.001"
    speeds = sorted(
        r.speed_kmh for r in travel.score_pairs_report(spark, sf).select("speed_kmh").collect()
        if r.speed_kmh is not None and r.speed_kmh != float("inf")
    )
    n = len(speeds)
    for r in travel.approx_speed_quantiles_report(spark, sf).collect():
        assert r.pairs == n
        ranks = [i + 1 for i, v in enumerate(speeds) if v == r.speed_kmh]
        assert any(abs(k - r.q * n) <= 0.001 * n + 1 for k in ranks)
