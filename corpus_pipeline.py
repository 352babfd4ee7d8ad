"""From raw documents to a training mix.

Each stage takes (spark, docs, root), with the documents that its predecessor
kept, and returns documents again; ``root`` holds the other tables.  Between
stages the documents are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.decontamination import drop_leaking
from martlake.llm.languages import fit_languages, keep_known_languages
from martlake.llm.mixing import draw_mix
from martlake.llm.near_duplicates import drop_near_duplicates
from martlake.llm.secrets import redact_secrets
from martlake.sinks.staged import intermediate_tables, materialise


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts in no language that the corpus has, such as noise without letters."""
    return keep_known_languages(docs, fit_languages(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80 % alike."""
    return drop_near_duplicates(docs, shingle_words=5, similarity_percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_leaking(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mark; no document is dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents so that each source has its share of the words; ``copies`` says how often each is used."""
    return draw_mix(docs)


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", keep_first_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact),
    ("mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Of the tables written on the way only the last stage's output stays.
    """
    docs, output = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in STAGES:
        with intermediate_tables(spark) as tables:
            docs = materialise(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
            tables[:], output = tables[:-1] + output, tables[-1:]
    return docs
