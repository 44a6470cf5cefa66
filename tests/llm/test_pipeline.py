"""Each stage of the corpus pipeline on documents made up for the test, with columns that stages use themselves."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the of and river house green walks under morning light never table".split(),
         "de": "der die und Fluss Haus geht unter Morgen Licht niemals Tisch schön".split()}
EXTRA = {"score": "a score", "size": 7, "copy": "1", "Copies": 2, "kept": None, "body": "b", "cut_body": 5, "other_columns": "o", "lang_pred": "x", "a b": "c"}
NAMES = ["doc_id", "text", "lang", "source", "n_chars", *EXTRA]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size int, copy string, Copies int, kept int, " \
         "body string, cut_body int, other_columns string, lang_pred string, `a b` string"


def prose(seed: int, lang: str, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rows = [(i, prose(i, lang, 80), lang, "abc"[i % 3]) for i in range(40) for lang in [("en", "de")[i % 2]]]
    shared = prose(99, "en", 60)
    rows += [(50, prose(7, "de", 80), None, None), (51, prose(7, "de", 79) + " neu", "de", "a"), (52, None, "en", "a"), (53, "", "en", "b"), (54, "12 34 !", "en", None)]
    rows += [(60, prose(60, "en", 50) + " " + shared, "en", "b"), (61, shared + " " + prose(61, "en", 70), "en", "c"), (62, prose(62, "en", 30_000), "en", "a")]
    return [*rows, rows[0], rows[0]]


def table(spark, rows):
    return spark.createDataFrame([(*r, len(r[1]) if r[1] else 0, *EXTRA.values()) for r in rows], SCHEMA)


def kept(stage, spark, docs) -> list[dict]:
    found = stage(spark, docs, "")
    assert found.columns == docs.columns and [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
    rows = [dict(zip(found.columns, r)) for r in found.collect()]
    assert all(r[name] == value for r in rows for name, value in EXTRA.items())
    return rows


def test_languages(spark, texts):
    rows = kept(corpus_pipeline.keep_known_languages, spark, table(spark, texts))
    ids = [r["doc_id"] for r in rows]
    assert not {52, 53, 54} & set(ids) and ids.count(0) == 3 and {*range(40), 50, 51, 60, 61, 62} == set(ids)
    assert {r["doc_id"]: r["lang"] for r in rows}[50] == "de"


def test_near_copies(spark, texts):
    ids = sorted(r["doc_id"] for r in kept(corpus_pipeline.keep_one_of_each_group, spark, table(spark, texts)))
    assert ids == [*range(40), 52, 53, 54, 60, 61, 62]


def test_passages(spark, texts):
    rows = {r["doc_id"]: r for r in kept(corpus_pipeline.cut_repeated_passages, spark, table(spark, [t for t in texts if t[0] not in (0, 50, 51)]))}
    before = {t[0]: t[1] for t in texts}
    assert rows[61]["text"] == prose(61, "en", 70) and rows[61]["n_chars"] == len(rows[61]["text"])
    assert all(rows[i]["text"] == before[i] for i in before if i not in (0, 50, 51, 61))


def test_a_paragraph_with_a_few_other_words_stays_once(spark):
    words = [f"word{n}" for n in range(147)]
    edited = [f"other{n}" if n % 49 == 24 else word for n, word in enumerate(words)]
    docs = table(spark, [(i, f"top {i}\n{' '.join(own)}", "en", "a") for i, own in enumerate([words, edited])])
    found = {r["doc_id"]: r["text"].split() for r in kept(corpus_pipeline.cut_repeated_passages, spark, docs)}
    assert found == {0: ["top", "0", *words], 1: ["top", "1"]}


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages])
def test_a_filter_on_the_result_does_not_repeat_the_work_on_texts(spark, texts, stage):
    plan = stage(spark, table(spark, texts), "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_mix(spark, texts):
    rows = kept(corpus_pipeline.mix_sources, spark, table(spark, texts))
    times = {i: sum(r["doc_id"] == i for r in rows) for i in range(1, 63)}
    assert max(times.values()) <= 3 and {r["text"] for r in rows} <= {t[1] for t in texts}


def test_an_empty_table(spark, texts):
    empty = table(spark, texts).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0, name
