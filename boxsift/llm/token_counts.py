"""Count the tokens of texts under a byte-level BPE vocabulary, without making identifiers.

A piece of text starts as one symbol per byte; every merge removes one, so its
token count is its length less the number of merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.llm.bpe import merge

#: how byte-level vocabularies split a text before merging
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: counts remembered per worker, and the longest text remembered
REMEMBERED, SHORT = 700_000, 64
_BYTES = [bytes((b,)) for b in range(256)]


def _byte_characters() -> dict[int, str]:
    """The printable stand-in that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does, without added start or end tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        back = {c: b for b, c in _byte_characters().items()}
        pairs = (p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"])
        self.ranks: dict[tuple[bytes, bytes], int] = {}
        for i, (a, b) in enumerate(pairs):
            self.ranks[bytes(back[c] for c in a), bytes(back[c] for c in b)] = i
        # a special string in a text is one token, the longest first
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _remember(self, counts: dict[str, int], text: str, count: int) -> int:
        if len(text) <= SHORT:
            if len(counts) >= REMEMBERED:
                counts.clear()
            counts[text] = count
        return count

    def _pieces(self, text: str) -> int:
        known, total = self.pieces, 0
        for piece in SPLIT.findall(text):
            total += known.get(piece) or self._remember(known, piece, self._merged(piece))
        return total

    def _merged(self, piece: str) -> int:
        symbols = [_BYTES[b] for b in piece.encode()]
        return len(merge(symbols, self.ranks.get)) if len(symbols) > 1 else 1

    def _word(self, word: str) -> int | None:
        """The count of a space and ``word``, or None if white space beside that space changes the split."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self._remember(self.words, word, self._pieces(" " + word))

    def _part(self, text: str) -> int:
        # a single space between two words starts the second one's piece, so words can be counted one by one
        first, *words = text.split(" ")
        if first and first[-1].isspace():
            return self._pieces(text)
        total, known = self._pieces(first), self.words
        for word in words:
            count = known.get(word) or self._word(word)
            if count is None:
                return self._pieces(text)
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special string in it is one token."""
        if not self.special:
            return self._part(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._part, parts))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens)`` of every whole text, one row per input row.

    A null or empty text has no bytes and no tokens. ``vocabulary`` is the path
    of a byte-level BPE file that every worker can read. Other columns are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = counter(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [tokens.count(t) for t in batch["text"]]})

    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
