"""Proofs equal those of a hash tree built in plain Python, whatever the sizes of the sources."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over some digests and, for each, its siblings all the way up."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            run = range(i - i % 3, min(i - i % 3 + 3, len(nodes)))
            for m in members:
                proofs[m] += "".join(nodes[j] for j in run if j != i)
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> Counter:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[source] = mine, *plain_tree([r[2] for r in mine])
    root, above = plain_tree([trees[s][1] for s in sources])
    found = Counter()
    for source, proof in zip(sources, above):
        mine, subroot, proofs = trees[source]
        found.update((r[0], r[2], subroot, root, h(p + proof)) for r, p in zip(mine, proofs))
    return found


SIZES = [{"a": 1}, {"a": 3, None: 1, "": 2}, {"b": 9, "é": 10, "z": 4}, {"hot": 7000, "a": 250, None: 90}, {f"s{i}": 1 + i % 3 for i in range(100)}]


@pytest.mark.parametrize("sizes, levels", [(SIZES[0], 6), (SIZES[1], 6), (SIZES[2], 2), (SIZES[3], 2), (SIZES[3], 6), (SIZES[4], 2)])
def test_proofs_equal_a_plain_tree(spark, sizes, levels):
    rows = [(i, source, h(str(i), str(source))) for source, n in sizes.items() for i in range(n)]
    records = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(5)
    changed = F.col("doc_id") % 2 == 0
    found = manifest.prove_rows(records.withColumn("seen", F.when(changed, F.sha2("leaf", 256)).otherwise(F.col("leaf"))), levels).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected(rows)
    assert all(r["verified"] == (r["doc_id"] % 2 == 1) == (r["folded_root"] == r["root"]) for r in found)


def test_odd_rows(odd_docs):
    leaf = manifest.record_digest(F.col("doc_id"), F.col("text"))
    records = odd_docs.withColumns({"leaf": leaf, "seen": leaf})
    rows = [(r["doc_id"], r["source"], r["leaf"]) for r in records.collect()]
    found = manifest.prove_rows(records).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected(rows) and all(r["verified"] for r in found)
    assert manifest.prove_rows(records.filter("false")).collect() == []
    one = odd_docs.select(manifest.record_digest(F.lit(10), F.lit("a\né"), F.lit(None))).first()[0]
    assert one == h("2:10", "4:a\né", "-")
