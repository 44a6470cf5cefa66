"""Corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from boxsift.llm import cascade, jobs, language, mixing, near_copies, passages, shards, subwords, token_counts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, body string, size string"


def sentence(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(count)]


def edited(words: list[str], every: int) -> str:
    return " ".join(w + "x" if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up for these tests: copies, edited copies, repeats, odd characters and sizes."""
    long = sentence(1, 400)
    shared = " ".join(sentence(2, 60))
    near = [edited(long, every) for every in (30, 45, 60, 90, 200)]
    around = [" ".join([*sentence(s, 30), shared, *sentence(s + 100, 40)]) for s in range(10, 14)]
    return [None, "", "  \n\t ", "one", "One", "one two three", "ONE two three", "a b c d e f g", "a b c d e f g h", " ".join(long), " ".join(long),
            *near, *around, "spam " * 300, "é 日本 🎉\x0b x  y\n\n<|endoftext|> ▁ z", "x" * 20_000, "word " * 30_000, " ".join(sentence(7, 12_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[9], (None, "no id", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_similar_documents_equal_all_pairs(docs, texts, empty):
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 80 * len(one | other):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.group_near_copies(docs).collect()}
    assert found.pop(None) == (1, None)
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert near_copies.group_near_copies(empty).count() == 0


def test_repeated_passages_are_found_inside_lines_and_removed_once(docs, texts, empty):
    shared = " ".join(sentence(2, 60))
    found = passages.repeated_passages(docs)
    rows = found.collect()
    holders = [i for i, t in enumerate(texts) if t and shared in t]
    of_shared = [r for r in rows if r["doc_id"] in holders]
    assert [(r["doc_id"], r["first_word"], r["n_words"], r["removed"]) for r in sorted(of_shared, key=lambda r: r["doc_id"])] == \
        [(i, 30, 60, i != holders[0]) for i in holders]
    assert not {r["doc_id"] for r in rows} & {0, 1, 2, 3, 7, len(texts) - 1}
    cleaned = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, found).collect()}
    assert [shared in cleaned[i] for i in holders] == [True] + [False] * (len(holders) - 1)
    assert cleaned[8] == texts[8] and cleaned[0] is None
    assert passages.repeated_passages(empty).count() == 0


def test_passages_repeat_in_places_that_differ_from_the_first(spark):
    """Made up for this test: the first document quotes a part of what the others hold in full."""
    whole = sentence(20, 55)
    rows = []
    for i, (start, end) in enumerate([(0, 49), (6, 55), (3, 30), (0, 55), (0, 55), (2, 53), (0, 55)]):
        rows.append((i, " ".join([*sentence(200 + i, 40), *whole[start:end], *sentence(300 + i, 40)]), "s", "", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = passages.repeated_passages(docs)
    assert sorted((r["doc_id"], r["first_word"], r["n_words"], r["removed"]) for r in found.collect()) == \
        [(3, 40, 55, False), (4, 40, 55, True), (5, 40, 51, True), (6, 40, 55, True)]
    assert len({r["component"] for r in found.collect()}) == 1
    cleaned = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, found).collect()}
    assert [" ".join(whole[2:53]) in cleaned[i] for i in range(7)] == [False, False, False, True, False, False, False]


def test_shards_have_exact_sizes_and_every_row(docs, empty):
    for piece_rows in (1_000_000, 2):
        rows = shards.into_shards(docs, 4, piece_rows=piece_rows).collect()
        assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
        sizes = Counter(r["shard"] for r in rows)
        assert max(sizes.values()) - min(sizes.values()) <= 1
        assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert shards.into_shards(empty, 4).count() == 0


def test_document_shards_hold_the_texts(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    dealt = jobs.shard_documents(spark, str(tmp_path))
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("crc32(") < plan.find("Window")  # digests are made after the rows have moved
    expected = Counter((r["doc_id"], len((r["text"] or "").encode()) + 16, zlib.crc32((r["text"] or "").encode())) for r in docs.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in dealt.collect()) == expected


def test_matrix_rows_and_columns_add_up_for_any_population():
    for rows in ([5, 0, 7], [600_000_000, 700_000_000, 3]):
        matrix = shards.communication_matrix(rows, 3, seed=1)
        assert matrix.sum(1).tolist() == rows and (matrix >= 0).all()
        assert matrix.sum(0).max() - matrix.sum(0).min() <= 1


def test_mix_comes_near_its_targets_and_repeats_itself(spark, empty):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 40)), None if i % 4 == 3 else "abc"[i % 4], "", "") for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs).collect()
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(target, abs=25)
        assert target <= 3 * own[0]["source_size"] + 1e-6 and all(0 <= r["copies"] <= 3 for r in own)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in mixed}
    assert mixing.mix(empty).count() == 0


def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect()}
    for i, text in enumerate(texts):
        assert found[i] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))


def test_subwords_equal_the_library_and_cover_the_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in subwords.encode_texts(docs.where("doc_id is not null"), path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text) and row["decoded"] == library.decode(row["ids"])
        assert row["ends"] == sorted(row["ends"]) and (row["ends"][-1:] or [0])[0] == len(text.encode())


def test_quality_counts_and_verdict_do_not_depend_on_the_order(docs, texts, empty):
    names = [rule.name for rule in cascade.RULES]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = []
    for order in (names, names[::-1], cascade.cascade_order(docs)):
        rows = {r["doc_id"]: r for r in cascade.apply_rules(docs, order, measures=counts).collect()}
        verdicts.append({k: r["kept"] for k, r in rows.items()})
    assert verdicts[0] == verdicts[1] == verdicts[2]
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        assert tuple(rows[i][c] for c in counts) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                                     len(lines) - len(set(lines)), len(repeated))
    assert cascade.apply_rules(empty, cascade.cascade_order(empty)).count() == 0


def test_languages_of_held_out_documents(spark, sf_small, empty):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    known = language.sample_dictionaries(docs.where("doc_id % 3 != 1"))
    found = language.identify(docs.where("doc_id % 3 = 1"), known).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    assert sum(r["rejected"] for r in found) <= 0.02 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in language.identify(odd, known).collect()} == {("und", 0.0, True)}
    assert language.identify(empty, language.sample_dictionaries(empty.withColumnRenamed("source", "lang"))).count() == 0
