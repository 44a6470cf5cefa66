"""Find long passages that texts have in common, and remove all but one.

Paragraphs, the lines of a text with ``min_words`` words or more, may differ a
little. Each has a MinHash signature of its five-word shingles, cut into bands
that are tuned to the wanted similarity. Paragraphs that agree on a band are
compared by the Jaccard similarity of their shingles, and similar ones are
copies of the first.

Equal passages are found wherever they stand, also within unlike paragraphs.
Every window of ``min_words`` words has a key: the words from its smallest shingle on.
Neighbouring windows mostly share theirs, so a text has a key per 18 words or so. Equal
windows have equal keys and stand alike around them. The windows of one key are
a stretch of text, and a stretch that occurs again whole is a match for all of
them at once. Only where stretches with the same key differ, one place of each
is compared window by window. Neighbouring matches become passages. The work
grows with the number of keys, however many texts share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxsift.llm import count_tree
from boxsift.llm.linking import similar_components
from boxsift.llm.tables import written
from boxsift.llm.words import groups_of_texts, mix, shingle_sets, windows, word_hashes
from boxsift.operators.components import connected_components

#: words in a window's key, and in a shingle
KEY, SHINGLE = 16, 5
#: values in a paragraph's signature
SIGNATURE = 80
_WORD = regex.compile(rb"[^\x20\x09-\x0D]+")


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``size`` neighbours, from running values forth and back within blocks."""
    count = len(values) - size + 1
    padded = np.append(values, np.repeat(values[-1:], -len(values) % size)).reshape(-1, size)
    forth = pick.accumulate(padded, axis=1).ravel()
    back = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:count], forth[size - 1:size - 1 + count])


def _whole_windows(words: np.ndarray, min_words: int) -> np.ndarray:
    """The hash of each run of ``min_words`` words, put together from shorter runs that cover it."""
    keys = windows(words, KEY)
    count = len(words) - min_words + 1
    total = np.zeros(max(count, 0), np.uint64)
    for start in [*range(0, min_words - KEY, KEY), min_words - KEY] if count > 0 else ():
        total = mix(total + keys[start:start + count])
    return total.astype(np.int64)


def stretches(words: np.ndarray, bounds: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that have one band key, none of them across two texts.

    ``text`` and ``word`` say where the first window starts, ``more`` how many
    follow it. ``band`` is the key, ``whole`` a hash of all words from the
    first window to the last.
    """
    if len(words) < min_words:
        return {name: np.empty(0, np.int64) for name in ("text", "word", "more", "band", "whole")}
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = windows(words, KEY)
    # the upper half orders the places by shingle, the lower half prefers the first of equal ones
    order = (windows(words, SHINGLE)[:len(keys)] & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    at = (_sliding(order, min_words - KEY + 1, np.minimum) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.flatnonzero(text[:len(at)] == text[min_words - 1:])
    new = np.flatnonzero(np.diff(at[inside], prepend=-1))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1] if len(new) else inside[new]
    hashes = _whole_windows(words, min_words).astype(np.uint64)
    whole = mix(mix(hashes[first] + (last - first).astype(np.uint64)) + hashes[last])
    return {"text": text[first], "word": first - bounds[text[first]], "more": last - first,
            "band": keys[at[first]].astype(np.int64), "whole": whole.astype(np.int64)}


def tuned_bands(percent: int, missed: float = 1e-4) -> tuple[int, int]:
    """How many bands of how many values a signature has.

    Bands are as long as they can be while two sets right at the wanted
    similarity agree on none of them with a chance of ``missed`` at most.
    """
    fits = [rows for rows in range(1, SIGNATURE + 1) if (1 - (percent / 100) ** rows) ** (SIGNATURE // rows) <= missed]
    if not fits:
        raise ValueError(f"signatures of {SIGNATURE} values are too short for similarities of {percent} percent")
    return SIGNATURE // fits[-1], fits[-1]


def paragraphs(texts: list[bytes], min_words: int, bands: int, rows: int) -> dict[str, np.ndarray | list]:
    """The lines of at least ``min_words`` words.

    ``text``, ``word`` and ``at`` say where one starts, in words and in bytes,
    ``n_words`` and ``size`` how long it is. ``id`` is a hash of its words,
    ``keys`` has one for each band of its MinHash signature.
    """
    lines = [text.split(b"\n") for text in texts]
    text = np.repeat(np.arange(len(texts)), [len(own) for own in lines])
    lines = [line for own in lines for line in own]
    words, bounds = word_hashes(lines)
    size = np.array([len(line) for line in lines], np.int64)
    at, first = np.cumsum(size + 1) - size - 1, np.searchsorted(text, text)
    chosen = np.flatnonzero(np.diff(bounds) >= min_words)
    n_words = np.diff(bounds)[chosen]
    count = n_words - SHINGLE + 1
    begin = np.cumsum(count) - count
    step = np.arange(count.sum()) - np.repeat(begin, count)
    shingles = windows(words, SHINGLE)[np.repeat(bounds[chosen], count) + step] if len(chosen) else np.empty(0, np.uint64)
    keys = np.zeros((len(chosen), bands), np.uint64)
    factors = mix(np.arange(2 * bands * rows, dtype=np.uint64)).reshape(bands, rows, 2)
    for band in range(bands if len(chosen) else 0):
        for factor, shift in factors[band]:
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(shingles * (factor | np.uint64(1)) + shift, begin))
    names = np.add.reduceat(mix(shingles + step.astype(np.uint64)), begin) if len(chosen) else shingles
    return {"text": text[chosen], "word": (bounds[:-1] - bounds[first])[chosen], "n_words": n_words, "at": (at - at[first])[chosen],
            "size": size[chosen], "id": names.astype(np.int64), "keys": list(keys.astype(np.int64))}


def similar_paragraphs(rows: DataFrame, min_words: int, percent: int) -> DataFrame:
    """``(owner, body, word, n_words, component)`` of the paragraphs that are similar to another one with other words.

    ``rows`` has ``owner``, ``body`` and ``text`` (binary).
    """
    bands = tuned_bands(percent)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts):
                found = paragraphs(texts[part], min_words, *bands)
                own = batch[["owner", "body"]].iloc[part].iloc[found.pop("text")].reset_index(drop=True)
                if len(own):
                    yield own.assign(**found)

    def to_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts):
                yield pd.DataFrame({"id": batch["id"].iloc[part].to_numpy(), "point": [count_tree.point(s) for s in shingle_sets(texts[part])]})

    kind = rows.schema["owner"].dataType.simpleString()
    found = written(rows.mapInPandas(sign, f"owner {kind}, body long, word int, n_words int, at int, size int, id long, keys array<long>"), "paragraphs")
    # equal paragraphs are compared once, and only those that agree with another on a band
    keyed = found.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("key")
    ids = written(keyed.join(shared, "key").select("id").distinct(), "paragraphs-to-compare")
    chosen = written(found.join(ids, "id").dropDuplicates(["id"]).select("id", "body", "at", "size", "keys"), "paragraphs-chosen")

    def bodies(ids: DataFrame) -> DataFrame:
        wanted = chosen.join(ids, "id").select("id", "body", "at", "size")
        return rows.join(wanted, "body").select("id", F.expr("substring(text, at + 1, size)").alias("text"))

    points = bodies(ids).dropDuplicates(["id"]).mapInPandas(to_points, "id long, point binary")
    items = written(chosen.select("id", "keys").join(points, "id"), "paragraph-points")
    return found.join(similar_components(items, bodies, percent), "id").select("owner", "body", "word", "n_words", "component")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, percent: int = 80) -> DataFrame:
    """``(key, body, first_word, n_words, component, removed)``: every passage that occurs again.

    A passage is a paragraph (a line of at least ``min_words`` words) whose
    five-word shingles have a Jaccard similarity of ``percent`` or more with
    another's, or a run of at least ``min_words`` equal words (split at ASCII
    white space) in two places, in one text or in several; passages that
    touch are one. ``component`` names
    passages that are linked; of each, the place first by key stays and the
    others are ``removed``. Texts without such a passage, null and empty ones
    included, have no row. ``body`` is the hash of key and text, to tell rows
    apart that repeat a key; repeated rows count as one text. Other columns are
    ignored.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts):
                found = stretches(*word_hashes(texts[part]), min_words)
                own = batch[["owner", "body"]].iloc[part].iloc[found.pop("text")].reset_index(drop=True)
                yield own.assign(**found)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The single windows of the stretches ``asked`` for: twice the first word, plus one if the whole stretch occurs again."""
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts):
                words, bounds = word_hashes(texts[part])
                found, own = stretches(words, bounds, min_words), batch.iloc[part]
                asked = np.concatenate([2 * bounds[i] + np.asarray(codes, np.int64) for i, codes in enumerate(own["asked"])])
                starts = bounds[found["text"]] + found["word"]
                chosen = np.flatnonzero(np.isin(starts, asked // 2))
                again = np.isin(2 * starts + 1, asked)
                stretch = np.repeat(chosen, found["more"][chosen] + 1)
                step = np.arange(len(stretch)) - np.searchsorted(stretch, stretch)
                places = own[["owner", "body"]].iloc[found["text"][stretch]].reset_index(drop=True)
                yield places.assign(again=again[stretch], band=found["band"][stretch], whole=found["whole"][stretch], step=step, word=found["word"][stretch] + step,
                                    window=_whole_windows(words, min_words)[starts[stretch] + step])

    rows = docs.select(F.col(key).alias("owner"), F.xxhash64(F.col(key), F.col(text)).alias("body"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["owner"].dataType.simpleString()
    place = F.struct("owner", "body", "word")
    places = written(rows.mapInPandas(find, f"owner {kind}, body long, word int, more int, band long, whole long"), "stretches")
    spot = F.xxhash64("body", "word")
    # the keys of a join are written first: so Spark can split the places of a very common one among tasks
    again = written(places.groupBy("band").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low != high").select("band"), "keys")
    places = written(places.join(again, "band"), "common-stretches")

    kinds = written(places.groupBy("band", "whole").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.min("more").alias("more")), "kinds")
    several = written(kinds.groupBy("band").agg(F.count("*").alias("kinds")).where("kinds > 1").select("band"), "mixed-keys")
    alike = (kinds.where("first != last").join(several, "band", "left_anti")
             .select("band", "whole", F.col("first.body").alias("first_body"), F.col("first.word").alias("base"), F.lit(0).alias("low"), F.col("more").alias("high")))
    asked = kinds.join(several, "band", "left_semi").groupBy(F.col("first.body").alias("body")).agg(
        F.collect_set(2 * F.col("first.word").cast("long") + (F.col("first") != F.col("last")).cast("int")).alias("asked"))
    single = written(rows.join(asked, "body").mapInPandas(
        spell, f"owner {kind}, body long, word int, again boolean, band long, whole long, step int, window long"), "windows")
    firsts = single.groupBy("band", "window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    partly = (single.select("band", "whole", "step", "window", "again").join(firsts, ["band", "window"]).where("again or first != last")
              .groupBy("band", "whole", F.col("first.body").alias("first_body"), (F.col("first.word") - F.col("step")).alias("base"))
              .agg(F.min("step").alias("low"), F.max("step").alias("high")))
    matched = (places.join(written(alike.union(partly), "matches"), ["band", "whole"])
               .select("body", "first_body", (F.col("word") - F.col("base")).alias("shift"),
                       (F.col("word") + F.col("low")).alias("from"), (F.col("word") + F.col("high") + min_words).alias("to")))

    # matches side by side with the same shift are one piece; pieces that touch are one run
    side_by_side = Window.partitionBy("body", "first_body", "shift").orderBy("from")
    apart = F.coalesce(F.lag("to").over(side_by_side) < F.col("from"), F.lit(True)).cast("int")
    pieces = (matched.repartition("body").withColumn("apart", apart).withColumn("piece", F.sum("apart").over(side_by_side))
              .groupBy("body", "first_body", "shift", "piece").agg(F.min("from").alias("from"), F.max("to").alias("to"))
              .select("body", "first_body", "shift", "from", "to"))
    similar = written(similar_paragraphs(rows, min_words, percent), "similar-paragraphs")
    heads = similar.groupBy("component").agg(F.min(place).alias("first"))
    pieces = pieces.union(similar.join(heads, "component").select(
        "body", F.col("first.body").alias("first_body"), (F.col("word") - F.col("first.word")).alias("shift"), "word", F.col("word") + F.col("n_words")))
    pieces = pieces.withColumn("removed", (F.col("body") != F.col("first_body")) | (F.col("shift") != 0))
    in_order = Window.partitionBy("body", "removed").orderBy("from", "to")
    reached = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (pieces.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("from")).cast("int"))
            .withColumn("run", F.xxhash64("body", "removed", F.sum("new").over(in_order))))
    runs = written(runs.select("run", "body", "removed", "from", "to", "first_body", (F.col("from") - F.col("shift")).alias("first_from")), "runs")
    passages = runs.groupBy("run", "body", "removed").agg(F.min("from").alias("first_word"), (F.max("to") - F.min("from")).alias("n_words"))

    # a removed run is linked with the runs that hold its first places; these are found by stretches of words
    last = F.col("first_word") + F.col("n_words") - min_words
    stayed = passages.where("not removed").select(
        F.col("body").alias("first_body"), F.col("run").alias("first_run"), "first_word", last.alias("last_word"),
        F.explode(F.sequence(F.floor(F.col("first_word") / min_words), F.floor(last / min_words))).alias("stretch"))
    copies = runs.where("removed").select("run", "first_body", "first_from", F.floor(F.col("first_from") / min_words).alias("stretch")).distinct()
    links = copies.join(stayed, ["first_body", "stretch"]).where("first_from between first_word and last_word").select("run", "first_run").distinct()
    named = written(passages.join(connected_components(links, "run", "first_run"), F.col("run") == F.col("id")), "named")
    # a place that stands for a part of a passage may itself lie in a copy of an earlier place
    gone = named.where("removed").select("body", F.col("first_word").alias("gone_from"), (F.col("first_word") + F.col("n_words")).alias("gone_to"))
    inside = (F.col("gone_from") <= F.col("first_word")) & (F.col("gone_to") >= F.col("first_word") + F.col("n_words"))
    named = named.where("removed").union(named.where("not removed").join(gone, (named["body"] == gone["body"]) & inside, "left_anti"))
    owners = rows.select("owner", "body").distinct()
    return named.join(owners, "body").select(F.col("owner").alias(key), "body", "first_word", "n_words", "component", "removed")


def remove_passages(docs: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the removed passages; texts of which no word is left go, others stay as they are."""
    spans = (repeated.where("removed").groupBy("body").agg(F.collect_set(F.struct("first_word", "n_words")).alias("cut_spans"))
             .withColumnRenamed("body", "cut_body"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for body, own in zip(texts, spans):
            if own is not None and len(own):
                data = body.encode()
                words = [m.span() for m in _WORD.finditer(data)]
                at, parts = 0, []
                for first, count in sorted((s["first_word"], s["n_words"]) for s in own):
                    parts.append(data[at:words[first][0]])
                    at = words[first + count][0] if first + count < len(words) else len(data)
                body = b"".join([*parts, data[at:]]).decode()
            out.append(body)
        return pd.Series(out)

    # else the filter on what is left is pushed below and every text is cut twice
    cut = cut.asNondeterministic()
    names = [F.col(f"`{c}`") for c in docs.columns]
    joined = docs.withColumn("cut_body", F.xxhash64(F.col(key), F.col(text))).join(spans, "cut_body", "left")
    cleaned = joined.withColumn(text, F.when(F.col("cut_spans").isNull(), F.col(text)).otherwise(cut(F.col(text), F.col("cut_spans"))))
    return cleaned.where(F.col("cut_spans").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(*names)
