"""Runs of repeated words against a search through all periods."""

import hashlib

import numpy as np
import pytest

from cardwatch.llm import repetition


def all_runs(words):
    """Every run, by comparing the text with itself at every distance."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for k in range(len(words) - period + 1):
            if k + period < len(words) and words[k] == words[k + period]:
                start = k if start is None else start
            elif start is not None:
                length = k + period - start
                if length >= max(12, 2 * period):
                    runs.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(rng):
    for _ in range(rng.integers(1, 6)):
        words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 180))
        if len(words) > 3 and rng.random() < 0.6:
            circle = rng.integers(0, 50, rng.integers(1, len(words) // 2 + 1))
            words = np.resize(circle, len(words))
            if rng.random() < 0.5:
                words[rng.integers(0, len(words))] = 99
        yield words


@pytest.mark.parametrize("widest", [8, repetition.WIDEST_BLOCK])
def test_runs_equal_all_runs(monkeypatch, widest):
    monkeypatch.setattr(repetition, "WIDEST_BLOCK", widest)
    rng = np.random.default_rng(5)
    for _ in range(150):
        texts = list(made_up_texts(rng))
        assert repetition.find_runs(texts) == [all_runs(t.tolist()) for t in texts]


def test_transform_multiplies_exactly():
    x, y = np.random.default_rng(3).integers(0, 1000, (2, 1, 256)).astype(float)
    product = repetition.transform(repetition._residues(repetition.transform(x) * repetition.transform(y)), inverse=True)[0]
    wanted = [sum(int(x[0, k]) * int(y[0, (at - k) % 256]) for k in range(256)) for at in range(256)]
    assert [int(p) % repetition.PRIME for p in product] == [256 * w % repetition.PRIME for w in wanted]


def test_documents(spark, odd_documents, no_documents):
    found = {r["doc_id"]: r for r in repetition.collapse_runs(odd_documents).collect()}
    assert found[0]["runs"] == [] and found[0]["collapsed"] == ""
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 60_000, 1)] and found[7]["collapsed"] == "long"
    assert [tuple(r) for r in found[9]["runs"]] == [(0, 500, 1)]
    spaced = next(r["text"] for r in odd_documents.where("doc_id = 8").collect())
    assert found[8]["collapsed"].encode() == b" ".join(spaced.encode().split())
    digests = repetition.run_digest(odd_documents).collect()
    assert sorted(r["doc_id"] for r in digests) == sorted([*range(11), 4])
    row = next(r for r in digests if r["doc_id"] == 9)
    assert tuple(row)[1:6] == (1, 0, 500, 1, 500_000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,500,1\n").hexdigest()
    assert tuple(next(r for r in digests if r["doc_id"] == 0))[1:6] == (0, None, None, None, None)
    assert repetition.run_digest(no_documents).count() == 0
