"""The manifest's tree and proofs, against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from boxsift.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree_of(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and each node's siblings from its run up."""
    above, proofs = [(i,) for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 16, len(nodes)))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in above[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        above = [tuple(leaf for i in run for leaf in above[i]) for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    leaves = sorted(((g, k, leaf_of(k, g, t)) for k, g, t in rows),
                    key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    groups = [(g, list(own)) for g, own in groupby(leaves, key=lambda r: r[0])]
    trees = [tree_of([leaf for *_, leaf in own]) for _, own in groups]
    root, over = tree_of([top for top, _ in trees])
    return {(k, g, leaf): (top, root, digest(*proof, *upper))
            for (g, own), (top, proofs), upper in zip(groups, trees, over) for (_, k, leaf), proof in zip(own, proofs)}


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, source string, text string, digest string, place int")
    changed = F.when(F.col("doc_id") % 5 == 0, manifest.digest_of("doc_id", "source", F.upper("text")))
    found = manifest.prove_rows(manifest.build_manifest(docs.repartition(3), manifest.digest_of("doc_id", "source", "text"), changed)).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    texts = {(k, g, leaf_of(k, g, t)): t for k, g, t in rows}
    for r in found:
        leaf = r["key"], r["group"], r["leaf"]
        assert (r["subroot"], r["root"]) == want[leaf][:2]
        if rows.count((*leaf[:2], texts[leaf])) == 1:  # equal rows have different siblings
            assert r["proof"] == want[leaf][2]
        tampered = leaf[0] is not None and leaf[0] % 5 == 0 and texts[leaf] is not None and texts[leaf] != texts[leaf].upper()
        assert r["verified"] == (not tampered) == (r["folded_root"] == r["root"])


def test_groups_of_all_sizes_equal_a_tree_in_plain_python(spark):
    rows = [(i, "big", f"text {i}") for i in range(300)] + [(i, "ü", "TEXT") for i in range(17)] + [(i, None, f"é{i}") for i in range(16)]
    rows += [(i, f"only {i}", "one") for i in range(20)]
    rows += [(None, "big", "no key"), (7, "big", None), (7, "big", ""), (8, "", "a" * 100_000), (9, "twice", "b"), (9, "twice", "b")]
    check(spark, rows)


def test_one_group_and_one_row(spark):
    check(spark, [(i, "a", "x") for i in range(16)])
    check(spark, [(3, None, "x")])


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    built = manifest.build_manifest(docs, manifest.digest_of("doc_id", "text"))
    assert built.root is None and manifest.prove_rows(built).count() == 0
