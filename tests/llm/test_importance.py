"""Importance resampling against a plain version in one process."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from cardwatch.llm import importance


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(docs, target):
    s = Counter(b for _, t in docs for b in plain_features(t)[1])
    t = Counter(b for x in target for b in plain_features(x)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in range(10_000)]
    rows = {}
    for doc_id, text in docs:
        words, features = plain_features(text)
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= 20]
    able = sorted((d for d, r in rows.items() if r[4]), key=lambda d: (-rows[d][2], d))
    for k, d in enumerate(able[: 25 * len(able) // 100], start=1):
        rows[d][3] = k
    return sorted((d, *r[:4]) for d, r in rows.items())


def test_draw_equals_plain_version(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    target = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    got = sorted(tuple(r) for r in importance.resample(docs, target).collect())
    assert got == plain_draw([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in target.collect()])


def test_bit_planes_sum_exactly():
    rng = np.random.default_rng(2)
    counts, gains = rng.integers(0, 70_000, (5, importance.BUCKETS)), rng.integers(-9_000, 12_000, importance.BUCKETS)
    assert (importance.gain_sums(counts, *importance.gain_planes(gains)) == counts @ gains).all()


def test_odd_documents(spark, odd_documents, no_documents):
    drawn = importance.resample(odd_documents, no_documents).collect()
    assert sorted(r["doc_id"] for r in drawn) == sorted([*range(11), 4])
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1]  # of five long enough
    assert importance.resample(no_documents, odd_documents).count() == 0
    same = spark.createDataFrame([(None, "word " * 30)] * 40, "doc_id long, text string")
    assert sorted(r["rank"] for r in importance.resample(same, same).collect() if r["rank"]) == list(range(1, 11))
