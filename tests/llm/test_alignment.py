"""Aligned vocabularies, against all overlaps found one by one with the vocabularies' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from boxsift.llm import alignment


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


TEXTS = ["Plain words, don't they?", "", None, " ", "  two  spaces\n\n\tand tabs ", "naïve Straße — 東京 😀😀", "<|endoftext|> <s> </s> <unk>", "a▁b", "x" * 700,
         "And " * 900, "0123456789" * 80, "same text", "same text", "Кириллица и ещё слова", "é", "\u0000 zero", "the the the cat\r\n"]


def by_hand(paths) -> list[tuple]:
    bytewise, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    bytewise.encode_special_tokens = True
    texts = []
    for text in TEXTS:
        a = bytewise.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        tokens = [[len(t) for t in a.tokens], [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]]
        if not text or "▁" in text:
            texts.append(([], [], [], []))
            continue
        spans = [[(sum(own[:i]), sum(own[:i + 1])) for i in range(len(own))] for own in tokens]
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[i for i, (s, e) in zip(ids, own) if low <= s and e <= high] for ids, own in ((a.ids, spans[0]), (b, spans[1]))] for low, high in zip([0, *cuts], cuts)]
        texts.append((a.ids, b, [(a.ids[i], b[j]) for i, j in links], groups))
    counts = Counter(pair for *_, links, _ in texts for pair in set(links))
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(best.get(a, 0), count)
    out = []
    for a, b, links, groups in texts:
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        out.append((len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(written.encode()).hexdigest() if a else ""))
    return out


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 30])
def test_all_links_and_counts(spark, paths, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    aligned = alignment.align_texts(docs.repartition(3), *paths)
    sums = alignment.link_statistics(aligned, len(alignment.vocabularies(*paths)[1].tokens))
    found = [(r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"] or 0, r["count_sum"] or 0, r["groups_sha256"])
             for r in aligned.join(sums, "row", "left").collect()]
    assert sorted(found) == sorted((i // 2, *row) for i, row in enumerate(by_hand(paths)))


def test_an_empty_table(spark, paths):
    aligned = alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert aligned.count() == 0 and alignment.link_statistics(aligned, 10).count() == 0
