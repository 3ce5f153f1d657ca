"""Rules and classifier against plain versions and held-out labels."""

import random
import re

import numpy as np

from cardwatch.llm import host_rules, quality_model
from cardwatch.llm.tables import WORD_PATTERN
from cardwatch.llm.text_stats import text_counts

from .conftest import documents


def plain_counts(text):
    words = re.findall(WORD_PATTERN, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD_PATTERN, x)]
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated)


def test_counts_equal_a_plain_version():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "ab ", " ", "\n", "#", "|", " ", "é", "\t"]) for _ in range(rng.randrange(60)))
        assert text_counts(text) == plain_counts(text)


def test_a_bad_host_goes_with_its_good_documents_and_a_small_one_does_not(spark):
    good, bad = " ".join(f"word{k}" for k in range(60)), "too short"
    texts = [bad] * 180 + [good] * 20 + [bad, bad, good] + [good] * 300
    sources = ["bad"] * 200 + ["small"] * 3 + [f"fine{k % 30}" for k in range(300)]
    rows = {r["doc_id"]: r for r in host_rules.judge_documents(documents(spark, texts, sources)).collect()}
    assert not any(rows[k]["kept"] for k in range(202))
    assert all(rows[k]["kept"] for k in range(202, 503))
    assert [k for k in rows if rows[k]["base_failed"]] and not rows[190]["base_failed"]


def test_classifier_on_held_out_labels(spark, data_root):
    scores = quality_model.quality_score_report(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality_model.fit_trees(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.97


def test_scores_equal_a_plain_walk_through_the_trees():
    rng = np.random.default_rng(1)
    x = rng.random((500, 4)).round(1)  # many values lie exactly on a threshold
    model = quality_model.fit_trees(x, (x[:, 0] * x[:, 2] + 0.2 * rng.random(500) > 0.3).astype(float), trees=12)
    for row, score in zip(x, model.score(x)):
        total = model.start
        for tree in range(len(model.feature)):
            node = 0
            while node < model.feature.shape[1]:
                node = 2 * node + (2 if row[model.feature[tree, node]] > model.threshold[tree, node] else 1)
            total += model.value[tree, node - model.feature.shape[1]]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_host_verdicts_equal_a_plain_version(spark):
    rng = random.Random(6)
    failed = {f"host{k}": [rng.random() < rate for _ in range(rng.choice((1, 3, 20, 200)))] for k, rate in enumerate([0.02] * 20 + [0.5] * 10 + [0.97] * 10)}
    failed[None] = [True] * 150
    rates, sizes = [np.mean(v) for v in failed.values()], [len(v) for v in failed.values()]
    mean = np.mean(rates)
    spread = np.var(rates) - mean * (1 - mean) * np.mean([1 / n for n in sizes])
    weight = max(mean * (1 - mean) / spread - 1, host_rules.MIN_PRIOR_DOCS)
    want = {host for host, v in failed.items() if (sum(v) + mean * weight) / (len(v) + weight) > host_rules.HOST_LIMIT}
    rows = spark.createDataFrame([(host, f) for host, v in failed.items() for f in v], "source string, failed boolean")
    assert {r["bad_host"] for r in host_rules.rejected_hosts(rows).collect()} == want
    assert None in want and 1 < len(want) < 20
