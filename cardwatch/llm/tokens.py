"""Encoding whole texts to token ids inside Spark tasks."""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 0
ID = np.dtype("<u4")  # ids are kept as little-endian unsigned 32-bit numbers

# Words whose ids a Python worker remembers, and bytes of text that are encoded together.
KNOWN_WORDS = 300_000
BYTES_AT_ONCE = 3_000_000

PUNCTUATION = ".,;:!?#$%&*"

# Byte-level vocabularies write every byte as a character: printable ones as themselves, the others
# numbered from 256 on.
_numbers = count(256)
BYTE_CHARACTERS = "".join(chr(b if chr(b).isprintable() and b != ord(" ") else next(_numbers)) for b in range(256))

# A space that follows a blank, before another blank or the end: not a place to cut a text at.
_BLANK = r"[\s\v\x{85}\p{Z}]"
_LONG_BLANKS = rf"{_BLANK} ({_BLANK}|$)"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or by default the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts with a tokenizer file, and each frequent word only once.

    Byte-level tokenizers split a text into words before anything else, and a word takes the one
    space before it along. Such texts can be cut at their spaces and encoded word by word with
    the same ids. A word of letters only goes straight to the tokenizer's model, as there is nothing
    left to split. Texts with longer runs of blanks or with the string of a special token, which becomes that
    token, and all texts of other tokenizers are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.not_by_word = "|".join([_LONG_BLANKS, *added])
        kind = repr(self.tokenizer.pre_tokenizer)
        self.by_word = self.tokenizer.normalizer is None and kind.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in kind
        self.known: dict[str, bytes] = {}
        self.letters: set[str] = set()
        self.other_characters: set[str] = set()

    def _encode_batch(self, texts: list[str], at_once: int = 2_000) -> list[bytes]:
        """Ids of every text. The library's results take far more memory than the ids, so few are held."""
        return [
            np.array(e.ids, dtype=ID).tobytes()
            for at in range(0, len(texts), at_once)
            for e in self.tokenizer.encode_batch_fast(texts[at : at + at_once], add_special_tokens=False)
        ]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, by the model alone."""
        tokenize, ids, ends = self.tokenizer.model.tokenize, [], [0]
        written, _ = codecs.charmap_decode("\n".join(words).encode(), "strict", BYTE_CHARACTERS)
        for word in written.split(BYTE_CHARACTERS[ord("\n")]) if words else []:
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids) * ID.itemsize)
        packed = np.array(ids, dtype=ID).tobytes()
        return [packed[begin:end] for begin, end in pairwise(ends)]

    def _sort_characters(self, words: list[str]) -> None:
        """Asks the tokenizer which of the characters it has not met yet it takes for letters."""
        for c in set("".join(words)) - self.letters - self.other_characters:
            joined = len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{c}")) == 1
            (self.letters if joined else self.other_characters).add(c)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words with at most one space, in front."""
        self._sort_characters(words)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        # punctuation after a letter is encoded apart, so that a word is learned once for all its endings
        stems = [stem if (stem := word.rstrip(PUNCTUATION))[-1:] in self.letters else word for word in words]
        endings = [word[len(stem) :] for word, stem in zip(words, stems)]
        new = set(stems).union(endings).difference(self.known)
        letters = [part for part in new if self.letters.issuperset(part.removeprefix(" ")) and part != " "]
        rest = list(new.difference(letters))
        self.known.update(zip(letters, self._encode_letters(letters)))
        self.known.update(zip(rest, self._encode_batch(rest)))
        return [self.known[stem] + self.known[ending] for stem, ending in zip(stems, endings)]

    def _encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        parts = pc.split_pattern(texts, " ")
        first = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        flat = parts.flatten()
        words = flat.dictionary_encode()
        ids = self._word_ids([f" {w}" for w in words.dictionary.to_numpy(zero_copy_only=False)] + flat.take(pa.array(first)).to_pylist())
        code = words.indices.to_numpy().astype(np.int64)
        code[first] = len(words.dictionary) + np.arange(len(first))  # no space stands before these
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // ID.itemsize
        table, begin, many = np.frombuffer(b"".join(ids), ID), np.cumsum(size) - size, size[code]
        end = np.cumsum(many)
        tokens = table[np.arange(end[-1]) + np.repeat(begin[code] - end + many, many)]
        return np.split(tokens, (end - many)[first[1:]])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; none for NULL and empty texts."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return []
        whole = pc.match_substring_regex(texts, self.not_by_word).to_numpy(zero_copy_only=False) if self.by_word else np.ones(len(texts), bool)
        out = np.empty(len(texts), dtype=object)
        if whole.any():
            rows = np.flatnonzero(whole)
            for at, ids in zip(rows, self._encode_batch(texts.take(pa.array(rows)).to_pylist(), at_once=10)):
                out[at] = np.frombuffer(ids, ID)
        if not whole.all():
            rows = np.flatnonzero(~whole)
            for at, ids in zip(rows, self._encode_words(texts.take(pa.array(rows)))):
                out[at] = ids
        return list(out)


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, which keeps its known words from task to task."""
    # a task has one core, where the library's own threads only get in each other's way
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def encode_documents(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[tuple[object, np.ndarray]]:
    """``(id, token ids with the end id)`` for every row of batches with the columns id and text."""
    encode = encoder(tokenizer_path(path)).encode
    for batch in batches:
        filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // BYTES_AT_ONCE
        for first, last in pairwise([0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]):
            rows = batch.slice(first, last - first)
            for doc_id, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1))):
                yield doc_id, np.append(ids, ID.type(END_ID))
    # Arrow keeps the memory it has freed, and the worker process lives on for tasks of other kinds
    pa.default_memory_pool().release_unused()
