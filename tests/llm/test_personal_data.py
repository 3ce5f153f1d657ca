"""Clear spans against plain regular expressions, doubtful ones by their context. All data here is made up."""

import hashlib
import random
import re
from collections import Counter

import pytest

from cardwatch.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            doubled = "".join(str(int(d) * (2 if k % 2 else 1)) for k, d in enumerate(reversed(number)))
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(number) <= 19 and sum(map(int, doubled)) % 10 == 0,
                "phone": 8 <= len(number) <= 15,
            }
            if fits[kind]:
                yield kind, *m.span()


def clear_spans(text):
    return [s[:3] for s in pd_.find_spans(text) if s[0] in PLAIN]


def test_clear_spans_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", " ", "+", "(", ")", "1", "25", "256", "0007", "4111 1111 1111 1111", "+1 (017) 555-7713", "10.0.0.1", "é", "\n", "_"]
    for _ in range(4_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert clear_spans(text) == list(plain_spans(text)), text


@pytest.mark.parametrize(
    "text, kind",
    [
        ("Transfer to DE89 3704 0044 0532 0130 00 NOW PLEASE", "iban"),
        ("my amex card is 378282246310005", "short_card"),
        ("call (017) 555-7713 today", "local_phone"),
        ("social security number 078-05-1120", "social_security"),
    ],
)
def test_context_and_checksums_decide(text, kind):
    assert [s[0] for s in pd_.find_spans(text)] == [kind]
    if kind != "iban":  # its checksum is enough
        assert pd_.find_spans(re.sub("[a-zA-Z]+", "word", text)) == []
    assert pd_.find_spans("order " + text.replace("0", "1")) == []


def test_long_words_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, " @a.b" * 60_000, "+1" + " " * 300_000, "A1" * 150_000):
        pd_.find_spans(text)


def test_documents(spark, odd_documents, no_documents):
    found = pd_.find_personal_data(odd_documents).collect()
    assert sorted(r["doc_id"] for r in found) == sorted([*range(11), 4]) and not any(r["spans"] for r in found)
    assert pd_.find_personal_data(no_documents).count() == 0
    texts = spark.createDataFrame([(1, "mail a@b.de or 10.0.0.1."), (2, None), (3, "é😀 c@d.fr")], "doc_id long, text string")
    assert [tuple(s)[:3] for s in pd_.find_personal_data(texts).orderBy("doc_id").collect()[2]["spans"]] == [("email", 3, 9)]
    masked = pd_.without_personal_data(texts).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["mail <email> or <ip>.", None, "é😀 <email>"]


def test_report_equals_plain_patterns(spark, data_root):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = pd_.personal_data_report(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        plain = list(plain_spans(texts[row["doc_id"]]))
        many = Counter(kind for kind, _, _ in plain)
        assert [row[f"n_{kind}"] for kind in PLAIN] == [many[kind] for kind in PLAIN]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["spans"].startswith(listed)
