"""Finding personal data in whole texts: patterns propose spans, checksums confirm them, context decides.

Four kinds have a pattern that is clear enough by itself: e-mail addresses, IP addresses, payment cards (with
the Luhn checksum) and international phone numbers. They are always reported. Others are only reported if
words nearby speak for them, or if a checksum leaves little doubt: bank accounts (IBAN, modulo 97), shorter
card numbers, phone numbers without a country code and social security numbers. Every span has a score from
0 to 1: what its pattern and checksum are worth, plus or minus what the words around it say.

A span is ``kind, start, end, score``, in characters, with the end exclusive.

Defined cases: NULL and empty texts have no spans; repeated rows each get a row; texts are searched whole, in
time that grows in proportion to their length; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_corpus

REPORTED = 0.5  # least score of a reported span
CONTEXT_CHARACTERS = 48  # on both sides of a span
SUPPORT, DOUBT = 0.3, 0.3  # what words nearby add and take

# The characters that may stand before the @ of an address.
ADDRESS_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"

# Words that say a number means something else.
OTHER_NUMBERS = {"invoice", "isbn", "issn", "order", "part", "serial", "sku", "tracking", "version"}


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether a string of digits has the checksum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number without spaces has the checksum of an IBAN."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses. Every @ with a domain is looked at once, as a search from the front is slow on long words."""
    end = 0
    for m in re.finditer(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", text):
        before = text[end : m.start()]
        name = len(before) - len(before.rstrip(ADDRESS_CHARACTERS))
        end = m.end() if name else m.start() + 1
        if name:
            yield m.start() - name, end


def ips(text: str) -> Iterator[tuple[int, int]]:
    for m in re.finditer(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            yield m.span()


def _numbers(pattern: str, least: int, most: int, check: Callable[[str], bool] = bool) -> Callable[[str], Iterator[tuple[int, int]]]:
    """A search for matches with ``least`` to ``most`` digits that pass a check."""
    compiled = re.compile(pattern)

    def search(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in compiled.finditer(text) if least <= len(number := digits(m[0])) <= most and check(number))

    return search


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers in groups of four. Words in capitals may follow, so the end is where the checksum is right."""
    for m in re.finditer(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", text):
        found = m[0]
        while len(account := found.replace(" ", "")) >= 15:
            if passes_mod_97(account):
                yield m.start(), m.start() + len(found)
                break
            found = found.rpartition(" ")[0]


CARD = r"[0-9](?:[ -]?[0-9])++"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its search, what a match is worth, and the words that speak for it."""

    name: str
    search: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    words: frozenset[str]


CLEAR_KINDS = [
    Kind("email", emails, 0.9, frozenset({"contact", "email", "mail"})),
    Kind("ip", ips, 0.8, frozenset({"address", "host", "ip", "login", "server"})),
    Kind("card", _numbers(CARD, 16, 19, passes_luhn), 0.8, frozenset({"card", "credit", "debit", "mastercard", "visa"})),
    Kind("phone", _numbers(r"\+[0-9][ ().0-9-]+[0-9]", 8, 15), 0.8, frozenset({"call", "fax", "mobile", "phone", "tel"})),
]
DOUBTFUL_KINDS = [
    Kind("iban", ibans, 0.7, frozenset({"account", "bank", "iban", "konto", "transfer"})),
    Kind("short_card", _numbers(CARD, 13, 15, passes_luhn), 0.3, frozenset({"amex", "card", "credit", "debit"})),
    Kind("local_phone", _numbers(r"[(0-9](?<![0-9+][(0-9])[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])", 9, 11), 0.3, frozenset({"call", "fax", "mobile", "phone", "tel"})),
    Kind("social_security", _numbers(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", 9, 9), 0.4, frozenset({"security", "social", "ssn"})),
]
KINDS = [k.name for k in CLEAR_KINDS + DOUBTFUL_KINDS]


def in_context(text: str, start: int, end: int, kind: Kind) -> float:
    """The score of a span after a look at the words around it."""
    around = text[max(start - CONTEXT_CHARACTERS, 0) : start] + " " + text[end : end + CONTEXT_CHARACTERS]
    words = set(re.findall("[a-z]+", around.lower()))
    score = kind.score + SUPPORT * (not words.isdisjoint(kind.words)) - DOUBT * (not words.isdisjoint(OTHER_NUMBERS))
    return round(min(max(score, 0.0), 1.0), 2)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All personal data of a text, by kind and place. Doubtful spans that touch clear ones are left out."""
    if not text:
        return []
    spans = [(k.name, s, e, max(in_context(text, s, e, k), REPORTED)) for k in CLEAR_KINDS for s, e in k.search(text)]
    clear = [(s, e) for _, s, e, _ in spans]
    for kind in DOUBTFUL_KINDS:
        for start, end in kind.search(text):
            score = in_context(text, start, end, kind)
            if score >= REPORTED and not any(s < end and start < e for s, e in clear):
                spans.append((kind.name, start, end, score))
    return spans


def personal_data(text: Column) -> Column:
    """The spans of a text column: arrays of ``kind, start, end`` and ``score``."""

    @F.pandas_udf("kind array<string>, start array<long>, end array<long>, score array<double>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[list(v) for v in zip(*spans)] or [[], [], [], []] for spans in map(find_spans, batch)]
            yield pd.DataFrame(found, columns=["kind", "start", "end", "score"])

    return search(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans``, an array of ``kind, start, end, score``."""
    found = docs.select("doc_id", personal_data(F.col("text")).alias("f"))
    return found.select("doc_id", F.arrays_zip("f.kind", "f.start", "f.end", "f.score").alias("spans"))


def mask(text: str | None) -> str | None:
    """The text with the name of its kind in place of each span."""
    if not text:
        return text
    pieces, at = [], 0
    for start, end, kind in sorted((s, e, kind) for kind, s, e, _ in find_spans(text)):
        if end > at:  # clear spans of two kinds can overlap
            pieces += [text[at:start], f"<{kind}>" if start >= at else ""]
            at = end
    return "".join(pieces) + text[at:]


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    return docs.withColumn("text", masked("text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of its clear spans by kind, a checksum of them, and the list of all spans."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    clear = [k.name for k in CLEAR_KINDS]

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[number(k).alias(f"n_{k}") for k in clear],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(clear))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
