"""Small invented documents with every oddity a corpus can have."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "ba de fi go lu ma ne pi ro su ta vo".split() for b in "n r s l m t".split()]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls everywhere, blank and very long texts, repeated rows, and columns that the operators use inside."""
    long = " ".join(prose(1, 60_000))
    rows = [
        (1, " ".join(prose(2, 120)), "xx", "a"), (2, None, None, None), (3, "", "xx", "a"), (4, " \n\t ", "xx", None),
        (5, long, "xx", "b"), (6, long, "xx", "b"), (7, " ".join(prose(2, 120)), "yy", "a"), (7, " ".join(prose(2, 120)), "yy", "a"),
        (None, "a row without an id", "xx", "a"), (8, "word", None, "b"), (9, "x" * 50_000, "yy", ""), (10, "é ß 漢字 🙂   a b", "yy", "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clashing = ["node", "component", "id", "size", "n", "k", "c", "w", "owner", "key", "kept", "kept_id", "mixed_id", "copies",
                "digest", "found_id", "label_id", "open_id", "toxic", "rank", "draw", "spans", "score", "item_id", "n_chars"]
    return docs.selectExpr("*", *(f"cast(0 as long) as `{c}`" for c in clashing))
