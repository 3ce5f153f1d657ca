"""Token ids, their packing and their store: equal to the tokenizer's own ids, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import packing, token_store
from cardwatch.llm.tokens import TextEncoder, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_word_by_word_equals_whole_texts(tokenizer):
    rng = random.Random(2)
    parts = ["a", "Word", " ", " ", "  ", "\n", "\t", " ", " ", "é", "e\u0301", "!", "..", "'s", "12", "٣", "<|endoftext|>", "\x1c", "\x85", "漢"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(4000)] + [None, ""]
    found = TextEncoder(tokenizer_path()).encode(pa.array(texts))
    want = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [x.tolist() for x in found] == [e.ids for e in want]


def test_strings_of_special_tokens_become_the_tokens():
    assert TextEncoder(tokenizer_path()).encode(pa.array(["a <|endoftext|> b", "a b"]))[0].tolist() == [64, 220, 50256, 275]


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = TextEncoder(path)
    assert not encoder.by_word
    assert encoder.encode(pa.array(["Two  words"]))[0].tolist() == encoder.tokenizer.encode("Two  words", add_special_tokens=False).ids


def test_packed_documents_hold_all_tokens_without_gaps(odd_documents, tokenizer):
    rows = packing.packed_documents(odd_documents, capacity=64).collect()
    sequences, documents = {}, {}
    for r in rows:
        assert r["length"] == len(r["ids"]) // 4
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], {})[r["piece"]] = r
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 2  # a few pieces are longer than half
    for r in odd_documents.collect():
        pieces = [documents[r["doc_id"]][k] for k in range(len(documents[r["doc_id"]]))]
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert all(p["length"] == 64 for p in pieces[1:])
        assert [p["start"] for p in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]


@pytest.mark.parametrize("seed", range(6))
def test_layout_places_every_length_once(seed):
    rng = np.random.default_rng(seed)
    capacity = 200
    lengths = np.minimum(rng.lognormal(3.5, 1, size=10 ** (seed % 4 + 1)).astype(int) + 1, capacity)
    histogram = np.bincount(lengths, minlength=capacity + 1)
    layout = packing.Layout(histogram, capacity)
    used, next_rank = np.zeros(layout.sequences, dtype=int), np.zeros(capacity + 1, dtype=int)
    runs = layout.runs.tolist()
    for k, (key, first_rank, sequence, offset) in enumerate(runs):
        length = key >> packing._RANK_BITS
        end = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] >> packing._RANK_BITS == length else histogram[length]
        assert first_rank == next_rank[length]
        next_rank[length] = end
        used[sequence : sequence + end - first_rank] += length
    assert (next_rank == histogram).all() and used.max() <= capacity
    assert layout.sequences <= 1.02 * histogram @ np.arange(capacity + 1) / capacity + 1


@pytest.mark.parametrize("top", [1, 200, 256, 70_000, 2**32])
def test_codes_round_trip_and_random_access(top):
    for n in (0, 1, 511, 512, 513, 3000):
        ids = np.random.default_rng(n).integers(0, top, n).astype("<u4")
        codes = token_store.pack_codes(ids)
        assert (token_store.unpack_codes(codes) == ids).all()
        assert all(token_store.token_at(codes, i) == ids[i] for i in range(0, n, 7))


def test_store_round_trip(spark, odd_documents, no_documents, tokenizer, tmp_dir, monkeypatch):
    token_store.write_tokens(odd_documents, f"{tmp_dir}/tokens")
    rows = sorted(token_store.read_tokens(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r["start"])
    texts = sorted((r["doc_id"], r["text"] or "") for r in odd_documents.collect())
    everything = []
    for (doc_id, text), r in zip(texts, rows, strict=True):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert (r["doc_id"], r["start"]) == (doc_id, len(everything))
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        everything += ids
    for position in (0, 5, len(everything) // 2, len(everything) - 1):
        assert token_store.read_token(spark, f"{tmp_dir}/tokens", position) == everything[position]
    with pytest.raises(IndexError):
        token_store.read_token(spark, f"{tmp_dir}/tokens", len(everything))
    token_store.write_tokens(no_documents, f"{tmp_dir}/none")
    assert token_store.read_tokens(spark, f"{tmp_dir}/none").count() == 0
