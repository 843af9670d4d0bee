"""Tokenizing whole texts with the tokenizers library, word by word from a bounded memory."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: White space as the tokenizers' split patterns see it.
_BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and signs at whose borders the tokenizers part a word. An apostrophe may join its sides,
#: and a dotted capital I becomes two characters in lower case.
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-įı-ž", "!-&(-@\\[-`{-~"
#: Letters or signs with the blank before them, any other word or its rest whole, or blanks.
_CHUNK = re.compile(f" ?[{_LETTERS}]++(?=[{_SIGNS}{_BLANKS}]|$)| ?[{_SIGNS}]++(?=[{_LETTERS}{_BLANKS}]|$)"
                    f"| ?[^{_BLANKS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
#: Memory for known words and their ids. Longer words than ``LONG_WORD`` characters, such as whole
#: texts without blanks, are tokenized where they occur and not remembered.
REMEMBERED_BYTES, LONG_WORD = 150_000_000, 64
_WORD_BYTES = 190  # what a dictionary entry and its two objects take besides their content
_JOINED_WORDS = 500


class TextEncoder:
    """Token ids of texts; each distinct word is tokenized once while it is remembered.

    Byte-level and lower-casing word BPE tokenizers split texts at blanks, and between letters
    and signs, before they merge anything, so a text's ids are its words' ids in a row. The
    result equals encoding each text whole. Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per Spark task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.held = 0
        # words are tokenized many at a time, parted by a character that keeps one id of its own
        newline = self._ids("\n")
        self.mark, self.glue = ("\n", "\n") if len(newline) == 1 else ("\x01", " \x01 ")
        self.mark_ids = newline if len(newline) == 1 else self._ids("\x01")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.mark not in w and not w.isspace()] if len(self.mark_ids) == 1 else []
        for i in range(0, len(plain), _JOINED_WORDS):
            part = plain[i:i + _JOINED_WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast([self.glue.join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.mark_ids[0])
            if len(ends) == len(part) - 1:
                raw, a = ids.tobytes(), 0
                for word, b in zip(part, [*ends.tolist(), len(ids)]):
                    self.known[word] = raw[4 * a:4 * b]
                    a = b + 1
        for word in words:
            if word not in self.known:
                self.known[word] = np.array(self._ids(word), "<u4").tobytes()

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        for i in range(0, len(texts), 100):
            parts = [_CHUNK.findall(t or "") for t in texts[i:i + 100]]
            new = set().union(*parts).difference(self.known)
            if new and self.held > REMEMBERED_BYTES:
                # Common words were met first: they stay, while most of the later ones never come again.
                self.known = dict(islice(self.known.items(), len(self.known) // 4))
                self.held = sum(_WORD_BYTES + 4 * len(w) + len(ids) for w, ids in self.known.items())
                new = set().union(*parts).difference(self.known)
            if new:
                self._learn(list(new))
                self.held += sum(_WORD_BYTES + 4 * len(w) + len(self.known[w]) for w in new)
            for words in parts:
                yield b"".join(map(self.known.__getitem__, words))
            for word in [w for w in new if len(w) > LONG_WORD]:
                self.held -= _WORD_BYTES + 4 * len(word) + len(self.known.pop(word))


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file (a few MB), read by the driver and sent to the executors."""
    return spark.sparkContext.broadcast({"definition": Path(path).read_text(encoding="utf-8")})


def text_encoder(shared: Broadcast) -> TextEncoder:
    """The encoder of a shared tokenizer; a worker's tasks use the same one, with what it remembers."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = TextEncoder(held["definition"])
    return held["encoder"]


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)
