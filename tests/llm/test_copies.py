"""Near-duplicate documents and lines against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardwatch.llm import line_dedup, simhash
from cardwatch.llm.graph import connected_components
from corpus_pipeline import line_dedup as line_dedup_stage

from .conftest import documents


def groups(nodes, linked):
    """The least member of every node's connected group."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if name[a] > name[b] and linked(a, b):
                    name[a], changed = name[b], True
    return name


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(50, 50), (60, 61), (61, 60)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 30)} | {60: 60, 61: 60}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_whole_texts():
    for text in ("", "One", "One two THREE É four", "a b c d e f " * 300, " ".join(map(str, range(60_000)))):
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)
    assert simhash.fingerprint(None) == 0


def test_groups_of_fingerprints_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = {0, 15, -1}
    for _ in range(12):  # dense groups around random centres, and chains that leave them
        centre = at = rng.getrandbits(64)
        for _ in range(20):
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | 1 << rng.randrange(64)
            near = centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            prints |= {x - 2**64 if x >> 63 else x for x in (at, near, centre)}
    want = groups(sorted(prints), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    found = dict(simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long")).collect())
    assert {p: found.get(p, p) for p in prints} == want


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(500))
    docs = documents(spark, ["other words stand here", text, text.replace("w9 ", "x "), text, None, ""])
    assert sorted(r["doc_id"] for r in simhash.distinct_documents(docs).collect()) == [0, 1, 4]


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edits_between_lines_of_words():
    rng = random.Random(2)
    pairs = [(rng.choices("abcd", k=rng.randrange(14)), rng.choices("abcd", k=rng.randrange(14))) for _ in range(2000)]
    pairs.append((rng.choices("abcd", k=150), rng.choices("abcd", k=140)))
    assert all(line_dedup.word_edits(a, b) == edit_distance(a, b) for a, b in pairs)


def test_counts_differ_by_no_more_than_two_an_edit():
    """Made-up lines, one of them with more equal words than a count holds."""
    rng = random.Random(4)
    for line in (rng.choices("abcdefgh", k=60), ["a"] * 300):
        edited = list(line)
        for edits in range(1, 8):
            edited[rng.randrange(len(edited))] = f"new{edits}"
            a, b = (np.frombuffer(line_dedup.class_counts(" ".join(x)), dtype=np.uint8) for x in (line, edited))
            assert np.abs((a - b).view(np.int8).astype(int)).sum() <= 2 * edits


def test_repeated_lines_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(30)]
    lines = [[rng.choice(vocabulary) for _ in range(rng.randrange(6, 14))] for _ in range(25)] + [["ha"] * n for n in (7, 8, 9, 10, 30)]
    for _ in range(150):  # edits of earlier lines
        line = list(rng.choice(lines))
        for _ in range(rng.choice((0, 1, 1, 2))):
            at = rng.randrange(len(line))
            line[at : at + rng.randrange(2)] = [rng.choice(vocabulary)] * rng.randrange(2)
        if line:
            lines.append(line)
    texts = ["\n".join("  ".join(x) for x in lines[k : k + 6]) for k in range(0, len(lines), 6)]
    want, seen = {}, []
    for k, line in enumerate(lines):
        long = len(line) >= line_dedup.MIN_NEAR_WORDS
        gone = any(x == line or long and len(x) >= line_dedup.MIN_NEAR_WORDS and edit_distance(x, line) <= 1 for x in seen)
        seen.append(line)
        want.setdefault(k // 6, []).extend([] if gone else ["  ".join(line)])
    found = line_dedup.without_repeated_lines(documents(spark, texts)).select("doc_id", "text", "cut_lines").collect()
    assert {r["doc_id"]: r["text"] for r in found} == {k: "\n".join(v) for k, v in want.items()}
    assert sum(r["cut_lines"] for r in found) == len(lines) - sum(map(len, want.values()))


def test_near_repeats_of_long_lines_equal_all_pairs(spark):
    """Made-up lines of 18 to 70 words with up to 8 edits, some of which share a long passage."""
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = rng.choices(vocabulary, k=30)
    lines = [rng.choices(vocabulary, k=rng.randrange(18, 70)) for _ in range(20)] + [passage + rng.choices(vocabulary, k=12) for _ in range(10)] + [["ha"] * n for n in (20, 22, 25, 40)]
    for _ in range(150):
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(line))
            line[at : at + rng.randrange(2)] = [rng.choice(vocabulary)] * rng.randrange(2)
        lines.append(line)
    rng.shuffle(lines)
    want = [
        not any(x == line or edit_distance(x, line) <= max(min(len(x), len(line)) // line_dedup.WORDS_AN_EDIT, 1) for x in lines[:k])
        for k, line in enumerate(lines)
    ]
    found = line_dedup.without_repeated_lines(documents(spark, [" ".join(x) for x in lines])).select("doc_id", "cut_lines").collect()
    assert {r["doc_id"]: r["cut_lines"] == 0 for r in found} == dict(enumerate(want))
    assert 40 < sum(want) < 140


def test_blank_lines_stay(spark):
    found = line_dedup.without_repeated_lines(documents(spark, ["a b\n\n\nc", "\n\na  b\nd", None])).orderBy("doc_id").select(F.col("text")).collect()
    assert [r["text"] for r in found] == ["a b\n\n\nc", "\n\nd", None]


def test_copies_left_with_blank_lines_only_go(spark):
    docs = documents(spark, ["a b\n\n\nc", "a b\n\n\nc", "\n\n"])
    assert sorted(r["doc_id"] for r in line_dedup_stage(spark, docs, "").collect()) == [0, 2]


def test_neighbourhood_of_equal_words_is_shared():
    hashes, kinds = line_dedup.neighbourhood("x x x")
    shorter, shorter_kinds = line_dedup.neighbourhood("x x")
    assert set(hashes[kinds == line_dedup.SHORTENED]) == set(shorter[shorter_kinds == line_dedup.WHOLE])
    assert len(np.unique(hashes)) == 5


def test_tables_of_nodes_are_not_broadcast(spark):
    """However small a graph is, its joins take no memory of the driver."""
    plan = connected_components(spark.range(5).selectExpr("id a", "id + 1 b"))
    docs = documents(spark, ["one two three four five", "one two three four five", "six"])
    for df in (plan, simhash.near_duplicate_groups(docs)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
