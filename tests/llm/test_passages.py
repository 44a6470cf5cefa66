"""Repeated passages, against every window of 50 words that occurs twice and every two similar paragraphs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from boxsift.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def similar_words(texts: dict) -> set:
    """All words, as (text, number), of lines of 50 words or more whose five-word shingles are to 80 percent another line's."""
    lines, places = [], defaultdict(list)
    for key, text in texts.items():
        start = 0
        for line in (text or "").split("\n"):
            words = WORD.findall(line)
            if len(words) >= 50:
                lines.append((key, start, words, {tuple(words[i:i + 5]) for i in range(len(words) - 4)}))
                for shingle in lines[-1][3]:
                    places[shingle].append(len(lines) - 1)
            start += len(words)
    found = set()
    for n, (key, start, words, own) in enumerate(lines):
        shared = Counter(other for shingle in own for other in places[shingle] if other != n)
        if any(100 * both >= 80 * (len(own) + len(lines[other][3]) - both) and lines[other][2] != words for other, both in shared.items()):
            found |= {(key, start + d) for d in range(len(words))}
    return found


def repeated_words(texts: dict) -> set:
    """All words, as (text, number), that lie in a window of 50 words which occurs in two places."""
    places = defaultdict(list)
    for key, text in texts.items():
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            places[tuple(words[i:i + 50])].append((key, i))
    return {(key, i + d) for own in places.values() if len(own) > 1 for key, i in own for d in range(50)}


def found_words(rows: list) -> set:
    return {(r["doc_id"], r["first_word"] + d) for r in rows for d in range(r["n_words"])}


def check(spark, texts: dict) -> None:
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, word string")
    rows = passages.repeated_passages(docs).collect()
    assert found_words(rows) == repeated_words(texts) | similar_words(texts)


def periodic_texts() -> dict:
    """Texts made of short words over and over, with odd ends."""
    rng, texts = random.Random(5), {}
    for i in range(60):
        unit = rng.choice([["a"], ["a", "b"], ["a", "b", "c"], ["And"], ["x", "x", "y"]])
        body = (unit * 200)[rng.randrange(3):][:rng.randint(20, 160)]
        texts[i] = " ".join([*rng.choices("pqrstuv", k=rng.randint(0, 40)), *body, *rng.choices("pqrstuv", k=rng.randint(0, 60))])
    return texts


def test_periodic_texts(spark):
    check(spark, periodic_texts())


@pytest.mark.parametrize("length", [49, 50, 51, 60, 70, 200])
def test_one_word_over_and_over(spark, length):
    check(spark, {1: "And " * length})
    check(spark, {1: "p q " + "And " * length + "r s t", 2: "And " * 20, 3: "z"})


def test_the_odd_documents(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    check(spark, {r["doc_id"]: r["text"] for r in rows})


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: "one two"}])
def test_nothing_to_find(spark, texts):
    check(spark, texts)


def test_one_place_of_each_passage_stays(spark):
    rng = random.Random(1)
    shared = " ".join(f"s{rng.random()}" for _ in range(70))
    docs = spark.createDataFrame([(i, f"only {i} {shared} end{i}") for i in range(30)], "doc_id long, text string")
    found = passages.repeated_passages(docs)
    cleaned = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, found).collect()}
    assert cleaned == {0: f"only 0 {shared} end0"}  # the other lines are similar to the first as a whole


def test_similar_paragraphs_are_one_passage(spark):
    """Every 49th word differs, so no 50 words in a row are equal."""
    rng = random.Random(2)
    words = [f"w{rng.random()}" for _ in range(294)]
    edited = [f"other{n}" if n % 49 == 24 else word for n, word in enumerate(words)]
    texts = {i: f"top {i}\n{' '.join(own)}\nend {i}" for i, own in enumerate([words, rng.sample(words, 294), edited])}
    assert not repeated_words(texts)
    check(spark, texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    assert cleaned[0] == texts[0] and cleaned[1] == texts[1] and cleaned[2].split() == ["top", "2", "end", "2"]


def test_bands_are_tuned_to_the_similarity():
    for percent in (80, 90):
        bands, rows = passages.tuned_bands(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-4 and bands * rows <= passages.SIGNATURE
    assert passages.tuned_bands(90)[1] > passages.tuned_bands(80)[1]
