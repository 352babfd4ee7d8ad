"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from martlake.llm import near_duplicates
from martlake.operators.components import connected_components
from tests.llm.conftest import WORDS, prose


def copies(seed: int, base: list[str], n: int, changes: int) -> list[list[str]]:
    draw = random.Random(seed)
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(draw.randint(0, changes)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        out.append(words)
    return out


def brute_force(texts: list[str], words: int) -> list[int]:
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_all_pairs(spark, words):
    texts = copies(1, prose(10, 60), 120, 9) + copies(2, prose(11, 200), 40, 12) + [prose(100 + i, 5 + i) for i in range(60)]
    texts = [" ".join(t) for t in texts] + ["one", "One", "one two", "a b c d e", "A B C D E", ""]
    random.Random(5).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs, shingle_words=words).collect()
    assert [r["component_id"] for r in sorted(rows, key=lambda r: r["doc_id"])] == brute_force(texts, words)
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{100 + i: 100 for i in range(1, 40)}, 201: 200}
