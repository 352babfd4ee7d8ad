"""Mixing, chat trees, web archives and toxicity."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import chat, mixing, toxicity, warc
from martlake.session import new_work_dir
from tests.llm.conftest import prose


def test_targets_are_capped_and_reshared():
    assert mixing.share_budget([100, 100, 100], [5, 2, 1], 300, 3) == [187.5, 75.0, 37.5]
    assert mixing.share_budget([10, 100, 190], [5, 2, 1], 300, 3) == [30.0, 180.0, 90.0]
    assert mixing.share_budget([0, 1], [5, 2], 100, 3) == [0.0, 3.0]
    assert mixing.share_budget([], [], 0, 3) == []


@pytest.mark.parametrize("seed", range(8))
def test_budget_is_fitted_exactly_where_possible(seed):
    draw = np.random.default_rng(seed)
    sizes = np.unique(draw.integers(1, 3000, 200))
    counts = draw.integers(1, 50, len(sizes))
    for budget in (0, 1, 777, int((sizes * counts).sum()) // 3, int((sizes * counts).sum())):
        taken = mixing.fit_budget(sizes, counts, budget)
        total = int((taken * sizes).sum())
        assert (taken >= 0).all() and (taken <= counts).all() and total <= budget
        assert budget < 3000 or total == budget


@pytest.mark.parametrize("seed", range(30))
def test_budget_is_fitted_as_well_as_by_any_subset(seed):
    draw = np.random.default_rng(seed)
    # Small sizes, and a few very long documents.
    sizes = np.unique(draw.integers(1, 40, 5) if seed % 2 else draw.integers(60_000, 500_000, 6))
    counts = draw.integers(1, 4, len(sizes))
    subsets = np.stack(np.meshgrid(*[np.arange(c + 1) for c in counts]), -1).reshape(-1, len(sizes)) @ sizes
    for budget in draw.integers(0, (sizes * counts).sum() + 1, 10):
        taken = mixing.fit_budget(sizes, counts, int(budget))
        assert (taken <= counts).all() and (taken * sizes).sum() == subsets[subsets <= budget].max()


def test_few_very_long_documents():
    sizes = np.array([100_001, 100_002, 100_003])
    assert mixing.fit_budget(sizes, np.ones(3, np.int64), 210_000).sum() == 2


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(prose(i, 5 + i % 40)), ["a", "b", None][i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).cache()
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 1
    assert mixed.filter("taken > 3 * size").isEmpty()
    assert mixed.exceptAll(mixing.mix_sources(docs.repartition(7))).isEmpty()


# Invented chat turns, some of them full of control strings.
PIECES = ["</s>", "[INST]", "<|", "|>", "<\\|", "\\", "[/INST]", "<s>", "<|end|>\n", "<", "|", ">", "hello", "é🙂", "\n", "[\\INST]", "<|assistant|>\n"]


def test_escaping_is_reversible():
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 8)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_conversations_come_back_from_trees(spark):
    draw, expected, rows = random.Random(2), {}, []
    for c in range(300):
        turns = [("user", "hello")] * (c % 3 > 0) + [("assistant", "how can I help?")] * (c % 3 > 1)
        turns += [(draw.choice(["user", "assistant", "system", "|>"]), "".join(draw.choices(PIECES, k=3))) for _ in range(draw.randint(1, 4))]
        expected[c] = turns
        rows += [(c, i, role, text) for i, (role, text) in enumerate(turns)]
    trees = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).cache()
    read = chat.read_conversations(trees).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in read} == expected
    assert all(r["learned_texts"] == [text for role, text in expected[r["conv_id"]] if role == "assistant"] for r in read)
    # Shared turns are emitted once, and every token has its position in the conversation.
    assert trees.agg(F.sum(F.size("turns"))).first()[0] < len(rows)
    for tree in trees.collect():
        for turn in tree["turns"]:
            before = sum(s["end"] - s["start"] for s in turn["attends"])
            assert tree["positions"][turn["start"] : turn["end"]] == list(range(before, before + turn["end"] - turn["start"]))


def test_archives_are_read_by_range(spark, monkeypatch):
    pages = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2 \n", "<p>same</p>"), (3, None, None), (4, "u", "é" * 90_000), (-5, "v", ""), (6, "w", "WARC/1.1\r\n\r\n")]
    folder = new_work_dir(spark, "warc-test")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r["page_id"]: r for r in warc.read_archives(index, folder).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {1: 2, 2: None, 3: None, 4: None, -5: 3, 6: None}
    for i, url, html in pages:
        assert rows[i]["payload_bytes"] == len((html or "").encode())
        assert rows[i]["record_type"] == "revisit" or bytes(rows[i]["payload"]) == (html or "").encode()
    assert rows[2]["url"] == "http://a/2%20%0A" and rows[3]["url"] is None
    assert [r["page_id"] for r in warc.read_archives(index.filter("page_id = 4"), folder).collect()] == [4]
    monkeypatch.setattr(warc, "TASK_BYTES", 500)
    tasks = warc.read_archives(index, folder).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert len({r["task"] for r in tasks}) > 2 and len(tasks) == len(pages)
    assert rows[1]["payload_digest"] == base64.b32encode(hashlib.sha1(b"<p>same</p>").digest()).decode()


def test_disguised_insults_are_found(spark):
    draw = random.Random(3)
    insults, forms = ["grobnak", "stinkolo"], ["gr0bn4k", "s t i n k o l o", "grobnaaaak", "st1nk0lo", "g.r.o.b.n.a.k"]
    rows = []
    for i in range(400):
        words = prose(i, 30)
        if i % 4 == 0:
            words[draw.randrange(30)] = draw.choice(insults if i < 300 else forms)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    characters = toxicity.character_model(docs)
    model = toxicity.fit_toxicity(docs.filter("doc_id < 300"), characters)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.filter("doc_id >= 300"), characters, model).collect()}
    wrong = [i for i, score in scores.items() if (score >= toxicity.THRESHOLD) != (i % 4 == 0)]
    assert len(wrong) <= 2
