"""Fingerprints, against plain string comparison."""

from __future__ import annotations

import hashlib
import random

from boxsift.llm import fingerprints
from boxsift.llm.fingerprints import Fingerprint, fingerprint, likeness


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeïо😀", k=rng.randint(2, 9))) for _ in range(words))


def test_marks_show_exactly_how_far_two_texts_agree():
    for seed in range(40):
        one = prose(seed, 120)
        cut = random.Random(seed).randrange(len(one))
        other = one[:cut] + "#" + one[cut + 1:]
        a, b = Fingerprint(fingerprint(one)), Fingerprint(fingerprint(other))
        found = a.extension(0, b, 0)
        both = set(a.at) & set(b.at)
        assert found == max(at for at in both if one[:at] == other[:at])


def test_a_passage_is_found_where_it_has_moved():
    passage = prose(1, 500)
    a, b = fingerprint(passage + prose(2, 100)), fingerprint(prose(3, 90) + passage)
    assert likeness(a, b) > 0.6 and likeness(a, b) == likeness(b, a)


def test_likeness_follows_the_shared_part():
    text = prose(4, 800)
    half = len(text) // 2
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert 0.35 < likeness(fingerprint(text), fingerprint(text[:half] + prose(5, 400)[:half])) <= 0.51
    assert likeness(fingerprint(text), fingerprint(text[:300] + "x" + text[300:])) > 0.6
    assert likeness(fingerprint(text), fingerprint(prose(6, 800))) < 0.05
    assert likeness(fingerprint(""), fingerprint(text)) == 0 and likeness(fingerprint(""), fingerprint("")) == 1
    assert 0.3 < likeness(fingerprint("And " * 500), fingerprint("And " * 250 + prose(7, 300)[:1000])) <= 0.51


def test_a_long_text_is_hashed_in_blocks(monkeypatch):
    text = prose(8, 600)
    whole = fingerprint(text)
    monkeypatch.setattr(fingerprints, "BLOCK", 257)
    assert fingerprint(text) == whole


def rows_by_hand(rows: list[tuple]) -> dict:
    """Each distinct (key, text) with its edited text, following the rows by falling key."""
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    out = {}
    for (key, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        out.setdefault((key, len(text)), []).append((hashlib.sha256(edited.encode()).hexdigest(), fingerprint(text), fingerprint(edited),
                                                     likeness(fingerprint(text), fingerprint(after))))
    return out


def test_every_text_meets_the_next_one(spark):
    rows = [(i * 3 + 2**53, prose(i, i % 50)) for i in range(120)]
    rows += [(None, "no key"), (None, None), (5, None), (5, ""), (5, "same"), (5, "same"), (-7, prose(3, 20000)), (8, "\n \t"), (9, "And " * 40)]
    expected = rows_by_hand(rows)
    docs = spark.createDataFrame([(k, t, "x", 1, True) for k, t in rows], "doc_id long, text string, key string, part int, closing boolean")
    for parts in (1, 7):
        found = {}
        for r in fingerprints.fingerprint_edits(docs.repartition(5), parts=parts).collect():
            found.setdefault((r["doc_id"], r["n_chars"]), []).append((r["edited_sha256"], r["fingerprint"], r["edited_fingerprint"], r["near_next"]))
        assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_one_text_follows_itself_and_an_empty_table_has_no_rows(spark):
    one = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    row = fingerprints.fingerprint_edits(one, parts=3).collect()
    assert [r["edited_sha256"] for r in row] == [hashlib.sha256(b"abcabc").hexdigest()] and row[0]["near_next"] == 1
    assert fingerprints.fingerprint_edits(one.limit(0), parts=3).count() == 0
