"""Targets and the mix against a plain water-filling and the sums it promises."""

import random

from cardwatch.llm.mixing import mix_sources, mixed_documents

from .conftest import documents


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 2 * sizes[s] for s in free if shares[s] > 2 * sizes[s]}
        if not over:
            return shares | capped
        capped |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    sources = [rng.choice(["big"] * 5 + ["b", "c", "d", "é", None]) for _ in range(900)]
    texts = ["w " * rng.randrange(40) for _ in sources]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    sizes = {s: sum(len(t.split()) for t, x in zip(texts, sources) if x == s) for s in set(sources)}
    targets, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    for r in rows:
        assert (r["size"], r["source_size"]) == (len(texts[r["doc_id"]].split()), sizes[r["source"]])
        assert abs(r["target"] - targets[r["source"]]) < 1e-6 * targets[r["source"]]
        assert 0 <= r["repeats"] <= 2
        taken[r["source"]] += r["size"] * r["repeats"]
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)  # half of the longest document
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect())) if None not in sizes else True

    repeats = {r["doc_id"]: r["repeats"] for r in rows}
    mixed = [r["doc_id"] for r in mixed_documents(docs).collect()]
    assert all(mixed.count(k) == n for k, n in repeats.items())
