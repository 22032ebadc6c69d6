"""Encodes texts with a tokenizers file, looking up words that were met before.

Byte-pair tokenizers cut a text into words first and merge characters only
inside them, so a word always has the same ids. Words are found with byte tables
for a whole batch at once. Their ids come from a table of bounded size, and the
tokenizer sees only what the table lacks.

This holds for texts of ASCII and European letters and the two ways of cutting
that are known here. All other texts go to the tokenizer as they are.
"""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from cinemetric.llm.text import LOWER, Fingerprints, byte_column, cuts

#: How the two kinds of tokenizers cut texts into words.
KEEP_SPACE = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
DROP_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Places for words in the table (a power of 2), and ids it holds before it is emptied.
SLOTS = 1 << 20
MOST_IDS = 1 << 22
#: Bytes of text that are cut into words at once, which bounds the arrays for it.
STEP_BYTES = 1 << 18
SPACE, LETTER, DIGIT, OTHER, UNKNOWN = range(5)


def _kind(char: str) -> int:
    """What a character counts as; those that libraries or normalizers may treat differently are unknown."""
    if char in "\t\n\r ":
        return SPACE
    if char < " " or "\x7f" <= char <= "\xa0" or char > "ɏ" or char == "İ":
        return UNKNOWN
    return LETTER if regex.match(r"\p{L}", char) else DIGIT if regex.match(r"\p{N}", char) else OTHER


_ONE = np.array([_kind(chr(c)) if c < 128 else UNKNOWN for c in range(256)], np.uint8)
#: Characters of two bytes, from U+0080 on.
_TWO = np.array([_kind(chr(c)) for c in range(0x80, 0x800)], np.uint8)


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    kinds = _ONE[data]
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
    kinds[lead] = kinds[lead + 1] = _TWO[(data[lead].astype(np.int64) - 0xC2) * 64 + data[lead + 1] - 0x80]
    return kinds


def _cut(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, keep_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; documents are not empty and hold no unknown characters."""
    begins = np.append(True, kinds[1:] != kinds[:-1])
    begins[offsets[:-1]] = True
    if not keep_space:
        begins |= (kinds == DIGIT) & (data & 0xC0 != 0x80)
    runs = begins.copy()
    last = np.append(runs[1:], True)
    last[offsets[1:] - 1] = False  # only bytes that the same document continues after
    if keep_space:
        # The last white space before a word stands alone, or joins the word if it is a space.
        edge = np.flatnonzero(last & (kinds == SPACE))
        begins[edge] = True
        begins[edge[data[edge] == 0x20] + 1] = False
    quote = np.flatnonzero(last & (data == 0x27) & begins)
    quote = quote[kinds[quote + 1] == LETTER]
    padded = np.append(data, np.zeros(2, np.uint8))
    after, then = padded[quote + 1], padded[quote + 2]
    short = np.isin(after, [*b"stmd"])
    long = ~np.append(runs, [True, True])[quote + 2] & (((after == 0x72) | (after == 0x76)) & (then == 0x65) | (after == 0x6C) & (then == 0x6C))
    begins[quote[short | long] + 1] = False
    rest = quote[short | long] + np.where(short, 2, 3)[short | long]
    begins[rest[rest < len(data)]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))
    return (start, end) if keep_space else (start[kinds[start] != SPACE], end[kinds[start] != SPACE])


class Encoder:
    """Encodes batches of texts without special tokens, just as the tokenizer itself does."""

    def __init__(self, file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread takes memory
        self.tokenizer = Tokenizer.from_file(file)
        spec = json.loads(self.tokenizer.to_str())
        cut, parts = spec["pre_tokenizer"] or {}, (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.keep_space = spec["normalizer"] is None and KEEP_SPACE.items() <= cut.items()
        drops = parts[0].get("pattern") == {"Regex": DROP_SPACE} and [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self.by_word = self.keep_space or drops
        self.prints = np.zeros(SLOTS, np.uint64)
        self.at, self.size = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.zeros(MOST_IDS, np.uint32), 0

    def empty(self) -> None:
        """Forgets all words, in place so that a long-lived process doesn't grow."""
        self.size.fill(0)
        self.ids, self.used = self.ids[:MOST_IDS], 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where those of each text begin; null has none."""
        found = [self._encoded(texts[rows]) for rows in cuts(texts, STEP_BYTES)]
        size = np.concatenate([np.zeros(1, np.int64), *(np.diff(first) for _, first in found)])
        return np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in found)]), np.cumsum(size)

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_column(texts)
        kinds = _kinds(data)
        odd = kinds == UNKNOWN
        odd[:-1] |= (data[:-1] == 0x3C) & (data[1:] == 0x7C)  # may open a special token
        plain = np.diff(np.append(0, np.cumsum(odd))[offsets]) == 0 if self.by_word else np.zeros(len(texts), bool)
        if not plain.all():
            whole = np.flatnonzero(~plain)
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts.take(pa.array(whole)).fill_null("").to_pylist(), add_special_tokens=False)]
            ids, first = self._words(*byte_column(texts.filter(pa.array(plain))))
            size = np.zeros(len(texts), np.int64)
            size[plain], size[whole] = np.diff(first), [len(x) for x in found]
            upto = np.append(0, np.cumsum(size))
            out, of_plain = np.empty(upto[-1], np.uint32), np.repeat(plain, size)
            out[of_plain], out[~of_plain] = ids, np.fromiter(chain.from_iterable(found), np.uint32)
            return out, upto
        return self._words(data, offsets)

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start, end = _cut(data if self.keep_space else LOWER[data], np.unique(offsets), _kinds(data), self.keep_space)
        prints = Fingerprints(data if self.keep_space else LOWER[data])(start, end)
        slot = (prints & np.uint64(SLOTS - 1)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        new = np.flatnonzero((self.prints[slot] != prints) | (size == 0))
        if len(new):
            _, one, of = np.unique(prints[new], return_index=True, return_inverse=True)
            one = new[one]
            text = data.tobytes()
            words = [text[a:b].decode() for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            places = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
            first, self.used = self.used, self.used + int(sizes.sum())
            if self.used > len(self.ids):  # only until this call ends
                self.ids = np.append(self.ids, np.zeros(self.used - len(self.ids), np.uint32))
            self.ids[first : self.used] = np.fromiter(chain.from_iterable(found), np.uint32)
            at[new], size[new] = places[of], sizes[of]
            self.prints[slot[one]], self.at[slot[one]], self.size[slot[one]] = prints[one], places, sizes
        upto = np.append(0, np.cumsum(size, dtype=np.int64))
        ids = self.ids[np.arange(upto[-1]) + np.repeat(at - upto[:-1], size)]
        if self.used >= MOST_IDS:
            self.empty()
        return ids, upto[np.searchsorted(start, offsets)]


@cache
def encoder(file: str) -> Encoder:
    """The encoder of a Python process, which keeps the words that earlier tasks met."""
    return Encoder(file)
