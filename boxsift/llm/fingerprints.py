"""Fingerprints of texts that tell how much two of them have in common.

A text's prefix hashes are a polynomial in its characters, so two of them give
the hash of the span between. A fingerprint keeps the prefix hash at a few
marks: where the characters that follow hash to a rare value, which happens in
the same places of a shared passage wherever it stands, and at even steps from
the start. Two fingerprints then show which spans between marks are equal, and
how far an equal stretch goes on is found by binary search.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: characters that choose a mark, marks aimed at, and characters hashed at a time
WINDOW, MARKS, BLOCK = 16, 8, 1 << 20
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525_003)
_MARK = np.dtype([("at", "<u4"), ("name", "<u2"), ("first", "<u4"), ("second", "<u4")])


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo the prime, by doubling."""
    out = np.ones(count, np.uint64)
    filled = 1
    while filled < count:
        more = min(filled, count - filled)
        out[filled:filled + more] = out[:more] * np.uint64(pow(base, filled, PRIME)) % np.uint64(PRIME)
        filled += more
    return out


_UP = [_powers(base, BLOCK + WINDOW) for base in BASES]
_DOWN = _powers(pow(BASES[0], -1, PRIME), BLOCK + WINDOW)


def prefix_hashes(chars: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """The hash of every prefix of up to a block of characters, the empty one first."""
    terms = (chars.astype(np.uint64) + np.uint64(1)) * powers[:len(chars)] % np.uint64(PRIME)
    return np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64) % np.uint64(PRIME))


class Fingerprint:
    """Marks of one text: their places, names (0 for even steps) and prefix hashes; the last is the text's end."""

    def __init__(self, packed: str):
        marks = np.frombuffer(base64.b64decode(packed), _MARK)
        self.at = [0, *marks["at"].tolist()]
        self.names = [0, *marks["name"].tolist()]
        self.hashes = [[0, *marks["first"].tolist()], [0, *marks["second"].tolist()]]
        self.named = {name: i for i, name in enumerate(self.names) if name}

    def same_span(self, start: int, end: int, other: Fingerprint, other_start: int, other_end: int) -> bool:
        """Whether two spans of equal length between marks hold the same characters."""
        return all((own[end] - own[start]) * pow(base, other.at[other_start], PRIME) % PRIME ==
                   (their[other_end] - their[other_start]) * pow(base, self.at[start], PRIME) % PRIME
                   for base, own, their in zip(BASES, self.hashes, other.hashes))

    def extension(self, start: int, other: Fingerprint, other_start: int) -> int:
        """How many characters from two marks on are equal, up to the last mark that shows it."""
        theirs = {at - other.at[other_start]: i for i, at in enumerate(other.at[other_start + 1:], other_start + 1)}
        ends = [(i, theirs[at - self.at[start]]) for i, at in enumerate(self.at[start + 1:], start + 1) if at - self.at[start] in theirs]
        low, high = 0, len(ends)
        while low < high:  # a stretch that is equal up to one mark is equal up to all before it
            middle = (low + high + 1) // 2
            end, other_end = ends[middle - 1]
            if self.same_span(start, end, other, other_start, other_end):
                low = middle
            else:
                high = middle - 1
        return self.at[ends[low - 1][0]] - self.at[start] if low else 0

    def shared_with(self, other: Fingerprint) -> int:
        """Characters of this text in stretches that the other one has as well."""
        shared = reached = 0
        for i, (at, name) in enumerate(zip(self.at, self.names)):
            partner = 0 if i == 0 else other.named.get(name)
            if at >= reached and partner is not None:
                length = self.extension(i, other, partner)
                shared, reached = shared + length, at + length
        return shared


def fingerprint(text: str) -> str:
    """A text's marks as base64: about 20 whatever its length. Equal texts have equal fingerprints."""
    count = len(text)
    rare = np.uint64((1 << max(0, (count // MARKS).bit_length() - 1)) - 1)
    step = 1 << max(0, count.bit_length() - 3)
    before, found = [0, 0], []
    for start in range(0, count, BLOCK):
        size = min(BLOCK, count - start)
        chars = np.frombuffer(text[start:start + BLOCK + WINDOW - 1].encode("utf-32-le"), np.uint32)
        sums = [prefix_hashes(chars, powers) for powers in _UP]
        windows = max(0, min(size, len(chars) - WINDOW + 1))
        spans = (sums[0][WINDOW:WINDOW + windows] + np.uint64(PRIME) - sums[0][:windows]) % np.uint64(PRIME) * _DOWN[:windows] % np.uint64(PRIME)
        mixed = spans * np.uint64(0x9E3779B97F4A7C15)
        chosen = np.flatnonzero((mixed >> np.uint64(24)) & rare == 0)
        names = (mixed[chosen] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        even = np.arange(-start % step, size, step)
        at = np.concatenate([chosen, even, [size] if start + size == count else []]).astype(np.int64)
        marks = np.zeros(len(at), _MARK)
        marks["at"], marks["name"][:len(chosen)] = at + start, names
        for field, base, own, carried in zip(("first", "second"), BASES, sums, before):
            marks[field] = (own[at] * np.uint64(pow(base, start, PRIME)) + np.uint64(carried)) % np.uint64(PRIME)
        before = [(int(own[size]) * pow(base, start, PRIME) + carried) % PRIME for base, own, carried in zip(BASES, sums, before)]
        found.append(marks)
    marks = np.concatenate(found) if found else np.zeros(0, _MARK)
    # periodic text repeats its marks, of which the first one stands for all
    first = np.unique(marks["name"], return_index=True)[1]
    keep = marks["name"] == 0
    keep[first] = True
    marks = marks[keep & (marks["at"] > 0)]
    marks = marks[np.lexsort((-marks["name"].astype(np.int32), marks["at"]))]
    return base64.b64encode(marks[np.append(True, marks["at"][1:] != marks["at"][:-1])[:len(marks)]].tobytes()).decode()


def likeness(one: str, other: str) -> float:
    """The share of the longer text that both have in common, from 0 to 1, read from two fingerprints."""
    if one == other:
        return 1.0
    a, b = Fingerprint(one), Fingerprint(other)
    return min(a.shared_with(b), b.shared_with(a)) / max(a.at[-1], b.at[-1])


def _with_next(rows: DataFrame, parts: int) -> DataFrame:
    """Deal rows by falling key into ``parts`` stretches, each in order and closed by the row that follows it."""
    cuts = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    order = F.lit(0)
    if cuts:
        rows = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="number", outputCol="bucket", handleInvalid="keep") \
            .transform(rows.withColumn("number", F.col("key").cast("double"))).drop("number")
        order = F.when(F.col("key").isNull(), len(cuts) + 1).otherwise(len(cuts) - F.col("bucket"))
        rows = rows.withColumn("part", order.cast("int")).drop("bucket")
    else:
        rows = rows.withColumn("part", order)
    # one row per stretch
    heads = rows.groupBy("part").agg(F.max("key").alias("head")).orderBy("part").collect()
    closes = [(head["head"], heads[i - 1]["part"]) for i, head in enumerate(heads)]
    kind = rows.schema["key"].dataType.simpleString()
    closing = rows.sparkSession.createDataFrame(closes, f"head {kind}, closes int")
    copied = rows.join(F.broadcast(closing), F.col("key").eqNullSafe(F.col("head")), "left").drop("head")
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("closing")), F.struct(F.col("closes").alias("part"), F.lit(True).alias("closing")))
    dealt = copied.withColumn("place", F.explode(F.filter(places, lambda p: p["part"].isNotNull()))).select("key", "text", "place.part", "place.closing")
    return dealt.repartitionById(len(cuts) + 2, F.col("part")).sortWithinPartitions("part", "closing", F.col("key").desc_nulls_last(), "text")


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprint every text, an edited form of it and the text that follows, and compare them.

    The edited form ends in the first half of the next text instead of its own
    second half. Texts follow each other by falling ``key`` (a number; nulls
    last, equal keys by text), and the first follows the last. Returns ``(key,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``, one row per input row. A null text counts as empty; two empty
    texts are alike. Other columns are ignored. ``parts`` is how many tasks
    share the rows; by default as many as read them.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row that still waits for the next one
        for batch in batches:
            out = []
            for part, closing, own_key, body in zip(batch["part"], batch["closing"], batch["key"], batch["text"]):
                if last is None and closing:
                    continue
                mark = fingerprint(body)
                if last is not None:
                    last_key, last_body, last_mark = last
                    half = len(last_body) // 2
                    edited = last_body[:len(last_body) - half] + body[:half]
                    edited_mark = fingerprint(edited)
                    out.append((last_key, len(last_body), hashlib.sha256(edited.encode()).hexdigest(), last_mark, edited_mark,
                                likeness(last_mark, edited_mark), likeness(last_mark, mark)))
                last = None if closing else (own_key, body, mark)
            yield pd.DataFrame(out, columns=names)

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = f"key string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    dealt = _with_next(rows, parts or rows.rdd.getNumPartitions()).withColumn("key", F.col("key").cast("string"))
    return dealt.mapInPandas(compare, schema).select(F.col("key").cast(kind).alias(key), *names[1:])
