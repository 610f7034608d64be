"""Token ids of whole texts, at the speed of a dictionary lookup per word."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS = 400_000

# A run of Latin letters with ASCII punctuation behind it: the shape of nearly every word.
# Apostrophes and digits are left to the tokenizer, which splits them by rules of its own.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-;=?-@\[-`{}~]*)")
# Characters that str.split() takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit bytes, looked up lazily.

    Valid for tokenizers that drop white space and never join what it separates.  A full cache
    starts anew and keeps its words for one more turn, so frequent words stay and memory is
    bounded for any vocabulary.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.bytes_as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.older_parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letters(self, run: str) -> bytes:
        if not run.isascii():
            run = self.bytes_as_text.pre_tokenize_str(run)[0][0]
        return b"".join(token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(run))

    def part(self, run: str, encode) -> bytes:
        ids = self.parts.get(run)
        if ids is None:
            if len(self.parts) >= CACHED_WORDS:
                self.older_parts, self.parts = self.parts, {}
            ids = self.parts[run] = self.older_parts.get(run) or encode(run)
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            simple = SIMPLE_WORD.fullmatch(word)
            if simple is None:
                ids = self.encode(word)
            else:
                ids = self.part(simple[1].lower(), self.letters)
                if simple[2]:
                    ids += self.part(simple[2], self.encode)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if any(mark in text for mark in SEPARATORS):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))
