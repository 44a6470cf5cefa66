"""Align the tokens of two vocabularies over the same bytes, and count which tokens meet.

Every text has two rows of tokens that cover the same bytes. A state vector
holds, for all texts of a batch at once, which token of each side is being
read. One step links the two current tokens of every text, cuts where both end
on the same byte, and moves on the side that ends first, or both. Texts that are
through leave the vector. Long texts enter it in several lanes, which begin
where tokens of both sides end together.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.llm.tables import written
from boxsift.llm.token_counts import SPLIT, _byte_characters
from boxsift.llm.words import groups_of_texts

#: tokens after which a text gets another lane, and how many tokens further its start is looked for
LANE, AHEAD = 512, 64
#: text bytes aligned at a time
BATCH = 1 << 20
#: most pairs sent to every task; these are the frequent ones, the others are joined by shuffle
FREQUENT = 200_000


class ByteVocabulary:
    """A byte-level BPE vocabulary file, whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        back = {c: b for b, c in _byte_characters().items()}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.library = tiktoken.Encoding("byte-level", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode_ordinary(text) for text in texts]


class PieceVocabulary:
    """A subword model file with byte fallback."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [bytes((int(piece[3:5], 16),)) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.library.id_to_piece, range(len(self.library))))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def vocabularies(byte_level: str, pieces: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    return ByteVocabulary(byte_level), PieceVocabulary(pieces)


def lanes(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(a, b, a_stop)``: where lanes of a text begin and stop; both sides have a token end at each start."""
    a = b = 0
    for target in range(LANE, len(a_ends) - AHEAD, LANE):
        near = a_ends[target:target + AHEAD]
        place = np.searchsorted(b_ends, near)
        both = np.flatnonzero(b_ends[place] == near)
        if len(both):
            stop = target + int(both[0]) + 1
            yield a, b, stop
            a, b = stop, int(place[both[0]]) + 1
    yield a, b, len(a_ends)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, cut)`` of every link: the two tokens, and whether both end there.

    ``starts`` has a column ``(a, b, a_stop)`` per lane. Links come step by step, not text by text.
    """
    state, found = starts.copy(), []
    while state.shape[1]:
        a, b, stop = state
        a_end, b_end = a_ends[a], b_ends[b]
        found.append((a.copy(), b.copy(), a_end == b_end))
        a += a_end <= b_end
        b += b_end <= a_end
        if (a == stop).any():
            state = state[:, a < stop]
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)


class Aligner:
    """Aligns batches of texts under two vocabularies."""

    def __init__(self, byte_level: str, pieces: str):
        self.sides = vocabularies(byte_level, pieces)
        self.lengths = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]
        # every id as text with each mark that may follow it
        self.texts = [np.array([str(i) + mark for mark in marks for i in range(len(side.tokens))], object) for side, marks in zip(self.sides, (",|", ",;"))]

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; none for a text that is empty or that a side does not give back byte for byte."""
        spaced = [" " + text for text in texts]
        rows = self.sides[0].encode(spaced), self.sides[1].encode(texts)
        for i, text in enumerate(spaced):
            data = text.encode()
            if len(text) == 1 or any(b"".join(map(side.tokens.__getitem__, row[i])) != data for side, row in zip(self.sides, rows)):
                rows[0][i], rows[1][i] = [], []
        return rows

    def align(self, texts: list[str]) -> pd.DataFrame:
        """Per text: counts, the digest of its groups, and its distinct links with how often each occurs."""
        a_rows, b_rows = self.tokens(texts)
        (a_ids, a_bounds, a_ends), (b_ids, b_bounds, b_ends) = (_joined(rows, lengths) for rows, lengths in zip((a_rows, b_rows), self.lengths))
        starts = [(a_from + a, b_from + b, a_from + stop)
                  for a_from, a_to, b_from, b_to in zip(a_bounds, a_bounds[1:], b_bounds, b_bounds[1:]) if a_to > a_from
                  for a, b, stop in lanes(a_ends[a_from:a_to], b_ends[b_from:b_to])]
        a, b, cut = lockstep(a_ends, b_ends, np.array(starts, np.int64).reshape(-1, 3).T)

        owner = np.searchsorted(a_bounds, a, side="right") - 1
        width = np.int64(len(self.lengths[0])) * len(self.lengths[1])
        code, times = np.unique(owner * width + a_ids[a].astype(np.int64) * len(self.lengths[1]) + b_ids[b], return_counts=True)
        links = np.searchsorted(code, np.arange(len(texts) + 1) * width)
        digests = self._digests(a_ids, b_ids, a_bounds, b_bounds, np.sort(a[cut]), np.sort(b[cut]))
        code %= width
        return pd.DataFrame({"n_a": np.diff(a_bounds), "n_b": np.diff(b_bounds), "n_groups": np.bincount(owner[cut], minlength=len(texts)),
                             "n_links": np.bincount(owner, minlength=len(texts)), "groups_sha256": digests,
                             "links": [code[i:j] for i, j in zip(links, links[1:])], "times": [times[i:j].astype(np.int32) for i, j in zip(links, links[1:])]})

    def _digests(self, a_ids: np.ndarray, b_ids: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> list[str]:
        """The digest of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_last[a_cuts] = b_last[b_cuts] = 1
        # a group's tokens of one side stand behind those of the other side in all groups before, or in its own too
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        parts = np.empty(len(a_ids) + len(b_ids), object)
        parts[np.arange(len(a_ids)) + np.append(0, b_cuts + 1)[a_group]] = self.texts[0][a_ids + a_last * len(self.lengths[0])]
        parts[np.arange(len(b_ids)) + (a_cuts + 1)[b_group]] = self.texts[1][b_ids + b_last * len(self.lengths[1])]
        bounds = a_bounds + b_bounds
        return [hashlib.sha256("".join(parts[i:j].tolist())[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])]


def _joined(rows: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, the bounds of each text's, and the byte of its text at which each token ends."""
    bounds = np.cumsum([0, *map(len, rows)])
    ids = np.concatenate([np.array(row, np.int64) for row in rows]) if rows else np.empty(0, np.int64)
    ends = np.append(0, np.cumsum(lengths[ids]))
    return ids, bounds, ends[1:] - np.repeat(ends[bounds[:-1]], np.diff(bounds))


def align_texts(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, row, n_a, n_b, n_groups, n_links, groups_sha256, links, times)`` of every whole text, written once.

    The first vocabulary reads a space and the text, the second adds that space
    itself; strings of special tokens are plain text. ``links`` holds each
    distinct pair of linked ids as ``a * size of the second vocabulary + b``
    and ``times`` how often it occurs. A null or empty text has no tokens, nor
    has one whose bytes either side changes. ``row`` tells rows apart that
    repeat a key. Other columns are ignored. Both paths must be readable by
    every worker.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, row = Aligner(byte_level, pieces), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts, BATCH):
                found = aligner.align(texts[part])
                found.insert(0, "key", batch["key"].iloc[part].to_numpy())
                found.insert(1, "row", np.arange(row, row + len(found)))
                row += len(found)
                yield found

    rows = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    aligned = rows.mapInPandas(align, "key string, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>")
    return written(aligned.withColumn("key", F.col("key").cast(docs.schema[key].dataType)), "aligned").withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``(link, texts, best)``: how many texts hold each pair, and whether no pair of its first id is held by more."""
    counts = written(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("texts")), "pair-counts")
    first = F.floor(F.col("link") / second_size)
    # one row per id of the first vocabulary
    most = counts.groupBy(first.alias("first")).agg(F.max("texts").alias("most"))
    return written(counts.join(most, first == F.col("first")).select("link", "texts", (F.col("texts") == F.col("most")).alias("best")), "pairs")


def link_statistics(aligned: DataFrame, second_size: int) -> DataFrame:
    """``(row, n_best, count_sum)``: of a text's links, those that are their first id's most common, and the sum of all their counts.

    A pair that more than one in ``FREQUENT`` links belongs to is frequent, so
    there are at most that many; they go to every task. Links of other pairs
    are joined by shuffle, in which no key is frequent.
    """
    pairs = pair_counts(aligned, second_size)
    total = pairs.agg(F.sum("texts")).first()[0] or 0
    often = F.col("texts") * FREQUENT > total
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
    seen = links.join(F.broadcast(pairs.where(often)), "link", "left")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum")]
    rare = seen.where("texts is null").select("link", "row", "times").join(pairs.where(~often), "link")
    parts = seen.where("texts is not null").groupBy("row").agg(*sums).union(rare.groupBy("row").agg(*sums))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
