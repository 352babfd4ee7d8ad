"""Every operator and pipeline stage takes odd rows and empty tables without failing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlake.llm import chat, decontamination, languages, mixing, near_duplicates, repetition, secrets, substrings, toxicity, warc
from martlake.session import new_work_dir
from tests.llm.conftest import prose

NO_MODEL = (np.zeros(0, np.int64), np.zeros(0), -4.0)
PER_ROW = {
    "mixing": mixing.mix_sources,
    "secrets": secrets.find_secrets,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.character_model(docs), NO_MODEL),
    "repetition": repetition.judge_repetition,
    "substrings": substrings.remove_repeated_passages,
    "languages": lambda docs: languages.identify_languages(docs, languages.fit_languages(docs)),
    "near duplicates": near_duplicates.near_duplicate_groups,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(odd_docs, name):
    found = Counter(r[0] for r in PER_ROW[name](odd_docs).select("doc_id").collect())
    assert found == Counter(r[0] for r in odd_docs.select("doc_id").collect())


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_table(odd_docs, name):
    assert PER_ROW[name](odd_docs.filter("false")).collect() == []


def test_benchmark_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "two words"), (None, "a row without an id"), (4, "x" * 50_000)], "item_id long, text string")
    leaks = decontamination.find_leaks(odd_docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["matched_words"]) for r in leaks] == [(None, None, 5)]
    assert decontamination.find_leaks(odd_docs, items.filter("false")).collect() == []


def test_repeated_rows_are_copies(spark):
    text = " ".join(prose(5, 60))
    rows = [(i, " ".join(prose(100 + i, 40)), "a") for i in range(20)] * 3 + [(None, text, "b"), (None, text, "b"), (30, "", "b"), (30, "", "b"), (31, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert Counter(r["doc_id"] for r in kept) == Counter([*range(20), None, 30, 31])


def test_mix_draws_each_repeated_row_for_itself(spark):
    rows = [(i // 4, " ".join(prose(i // 4, 10)), "a") for i in range(80)] + [(None, " ".join(prose(99, 10)), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.draw_mix(docs, share=0.5).collect()
    assert sum(r["copies"] for r in drawn) == 40
    assert sum(r["copies"] for r in mixing.draw_mix(docs, share=2.0).collect() if r["doc_id"] is None) >= 1


def test_pipeline_stages(spark, odd_docs, tmp_path):
    spark.createDataFrame([(1, "nothing of this benchmark item is in any text")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_docs, odd_docs.filter("false")):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.materialise(stage(spark, docs, str(tmp_path)), "stage")
            assert sorted(docs.columns) == sorted(columns), name
    assert docs.filter(F.col("doc_id").isNotNull()).count() == 0


def test_conversations_of_odd_rows(spark):
    # Made-up turns: nulls, equal numbers, repeated rows, and columns that the operator uses inside.
    rows = [
        (1, 2, "assistant", None), (1, None, "user", "first"), (1, 2, "assistant", None), (None, 1, None, "lost"), (None, 2, "user", ""),
        (2, 1, "assistant", "x" * 100_000), (3, 1, "user", "b"), (3, 1, "user", "a"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "0 AS path", "0 AS turns", "0 AS tokens")
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    assert read == {
        1: [("user", "first"), ("assistant", ""), ("assistant", "")], None: [("", "lost"), ("user", "")],
        2: [("assistant", "x" * 100_000)], 3: [("user", "a"), ("user", "b")],
    }
    assert chat.summarise_conversations(turns.filter("false")).collect() == []


def test_archives_of_odd_rows(spark):
    rows = [(1, "u", "same"), (1, "u", "same"), (2, None, None), (3, "", "same"), (4, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "0 AS sha1", "0 AS same", "0 AS response_id", "0 AS offset")
    for table, expected in ((pages, [(1, 3), (1, 3), (2, 4), (3, None), (4, None)]), (pages.filter("false"), [])):
        folder = new_work_dir(spark, "warc-test")
        found = warc.read_archives(warc.write_archives(table, folder), folder).collect()
        assert sorted((r["page_id"], r["refers_to"]) for r in found) == expected
