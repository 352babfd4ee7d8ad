"""People with several customer ids, against a comparison of all records.  All names and contacts are made up for the tests."""

from __future__ import annotations

import itertools
import random

from martlake.operators.identities import people

SCHEMA = "id long, name string, phone string, email string"


def persons(spark, rows: list[tuple]) -> dict[int, tuple[int, int]]:
    return {r["customer_id"]: (r["person_id"], r["records"]) for r in people(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_links_need_a_contact_and_a_similar_name(spark):
    assert persons(spark, [
        (1, "Ana  Putri", "+62 812-3456-7890", None), (2, "ANA PUTRI ", "081234567890", "ana@x.example"), (3, "Anna Putr", None, " Ana@X.example "),
        (4, "Budi", "081234567890", "ana@x.example"), (5, "Ana Putri", None, "other@x.example"),
        (6, None, "081234567890", None), (7, "Ana Putri", "7890", ""), (8, "Ana Putri", "7890", ""), (9, "", "99 99 99 99 9", None), (10, "ab", "999999999", None),
        (11, "Añá Pütri", "81234567890", None),
    ]) == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1), 9: (9, 2), 10: (9, 2), 11: (11, 1)}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_many_names_at_one_contact(spark):
    rng = random.Random(5)
    names = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 14))) for _ in range(60)]
    names += ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    for name in names[60:100]:
        for _ in range(2):
            at = rng.randint(0, len(name))
            name = name[:at] + rng.choice(["", "z"]) + name[at + rng.randint(0, 1):]
        names.append(name)
    person = list(range(len(names)))
    for a, b in itertools.combinations(range(len(names)), 2):
        if distance(names[a], names[b]) <= 2 and person[a] != person[b]:
            low, high = sorted((person[a], person[b]))
            person = [low if p == high else p for p in person]
    found = persons(spark, [(i, name, "021 555 000 111", None) for i, name in enumerate(names)])
    assert found == {i: (p, person.count(p)) for i, p in enumerate(person)}
    assert 10 < len(set(person)) < len(names) - 20


def test_no_customers(spark):
    assert persons(spark, []) == {}
