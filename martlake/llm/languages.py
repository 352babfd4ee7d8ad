"""Language identification by nearest centroid.

A text is a vector of letter trigrams, weighted by term frequency and inverse
document frequency and normalised.  Each language has several centroids, found
by clustering its training texts, so that different registers of a language
need not average out.  A text belongs to the language of the centroid with the
highest cosine; if even that one is much further away than nearly all texts of
the language are at that length, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.kernels import slices
from martlake.llm.stages import bound_batches, held_out, materialise, read_documents

FEATURES = 1 << 13
CENTROIDS = 4
# The classifier is fitted on about this many texts of each language, drawn by a hash of the id.
TRAINING_TEXTS = 800
# Cosines grow with the length of a text, so what is usual is learned for the first 8, 16, 32, ... characters of
# the training texts, as long as this many texts are that long.
LENGTHS = 2 ** np.arange(3, 14)
MIN_LONG_TEXTS = 20
# A text is rejected if its cosine is below this share of the one that all but a few percent of texts reach.
LOW_PERCENT = 2
LOW_SHARE = 0.5
# It is also rejected below this cosine, whatever the language's texts are like.
LEAST_COSINE = 0.01
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Hashed letter trigrams of each text, a row per text; other characters count as one space between words."""
    codes = [np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32) for text in texts]
    doc = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    codes = np.concatenate(codes)
    letter = letter_table()[codes]
    opens = np.append(True, doc[1:] != doc[:-1])
    keep = letter | opens | np.append(False, letter[:-1])
    codes, doc = np.where(letter, codes, 0)[keep].astype(np.uint32), doc[keep]
    if len(codes) < 3:
        return np.zeros((len(texts), FEATURES))
    gram = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
    gram = (gram * np.uint32(0xC2B2AE35)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    inside = doc[:-2] == doc[2:]
    cell = doc[:-2][inside] * FEATURES + gram[inside]
    return np.bincount(cell, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES).astype(np.float64)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors; a text without letters is a zero vector."""
    vectors = counts * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from texts far from each other."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.argmin((vectors @ np.stack(chosen).T).max(axis=1))])
    centroids = np.stack(chosen)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    # A cluster of a few odd texts says little about the language.
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= min(sizes.max(), max(2, len(vectors) // 50))]


@dataclass
class LanguageModel:
    """``centroids`` by row, the language of each, and the least cosine of its texts for each of LENGTHS."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine with its nearest centroid, and whether the text is rejected."""
        counts = trigram_counts(texts)
        blank = ~np.array([bool(n) for n in counts.sum(axis=1)])
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), blank
        cosines = weigh(counts, self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
        length = np.maximum(np.searchsorted(LENGTHS, counts.sum(axis=1), side="right") - 1, 0)
        rejected = blank | (score < self.least[best, length])
        return [UNKNOWN if b else self.languages[i] for i, b in zip(best, blank)], np.where(blank, 0, score), rejected


def _in_rows(texts: pd.Series) -> Iterator[np.ndarray]:
    """Trigram counts of a bounded number of texts at a time."""
    for at in range(0, len(texts), 100):
        yield trigram_counts(texts.iloc[at : at + 100].tolist())


def _document_frequency(pdf: pd.DataFrame) -> pd.DataFrame:
    seen = sum((counts > 0).sum(axis=0) for counts in _in_rows(pdf["text"]))
    return pd.DataFrame({"lang": [pdf["lang"].iloc[0]], "n": [len(pdf)], "seen": [seen.astype(np.float64)]})


def least_cosines(texts: pd.Series, vectors: np.ndarray, centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The cosine below which a text is rejected, for each of LENGTHS.

    Every text is compared with the centroids as they would be without it, or
    a language of few texts would seem to have only texts close to them.
    """
    nearest = (vectors @ centroids.T).argmax(axis=1)
    sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
    own = sums[nearest]
    without = np.sqrt(np.maximum((own**2).sum(axis=1) - 2 * (own * vectors).sum(axis=1) + 1, 0))
    least = np.full(len(LENGTHS), LEAST_COSINE)
    for k, length in enumerate(LENGTHS):
        long = np.flatnonzero(texts.str.len() >= length)
        if len(long) < MIN_LONG_TEXTS:
            least[k:] = least[max(k - 1, 0)]
            break
        found = []
        for at in range(0, len(long), 100):
            rows = long[at : at + 100]
            starts = weigh(trigram_counts(texts.iloc[rows].str[:length].tolist()), idf)
            cosines = starts @ centroids.T
            rest = (starts * (own[rows] - vectors[rows])).sum(axis=1)
            cosines[np.arange(len(rows)), nearest[rows]] = np.where(without[rows] > 1e-3, rest / np.maximum(without[rows], 1e-3), 0)
            found.append(cosines.max(axis=1)[starts.any(axis=1)])
        found = np.concatenate(found)
        if len(found):
            least[k] = max(LEAST_COSINE, LOW_SHARE * np.percentile(found, LOW_PERCENT))
    return least


def _centroids(idf: np.ndarray, pdf: pd.DataFrame) -> pd.DataFrame:
    counts = np.concatenate([c.astype(np.float32) for c in _in_rows(pdf["text"])])
    full = counts.any(axis=1)
    vectors = weigh(counts, idf.astype(np.float32))[full]
    if not len(vectors):
        return pd.DataFrame({"lang": [], "least": [], "centroid": []})
    found = cluster(vectors, CENTROIDS)
    least = least_cosines(pdf["text"][full], vectors, found, idf)
    return pd.DataFrame({"lang": pdf["lang"].iloc[0], "least": [least] * len(found), "centroid": list(found.astype(np.float64))})


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit centroids on the texts and languages of ``labelled``; rows without either are ignored.

    About TRAINING_TEXTS texts per language are used, however large the table;
    each language's sample is clustered in one task.  The driver gets a few
    centroids per language.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.zeros((0, len(LENGTHS))))
    per_million = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(1e6 * TRAINING_TEXTS / n) + 1)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    sample = materialise(labelled.filter(draw < per_million[F.col("lang")]), "language-sample")
    seen = sample.groupBy("lang").applyInPandas(_document_frequency, "lang string, n long, seen array<double>").collect()
    total = sum(r["n"] for r in seen)
    idf = np.log((1 + total) / (1 + sum((np.array(r["seen"]) for r in seen), np.zeros(FEATURES)))) + 1
    rows = sample.groupBy("lang").applyInPandas(
        lambda pdf: _centroids(idf, pdf), "lang string, least array<double>, centroid array<double>"
    ).collect()
    rows.sort(key=lambda r: r["lang"])
    return LanguageModel(
        [r["lang"] for r in rows], np.array([r["centroid"] for r in rows]).reshape(-1, FEATURES), idf,
        np.array([r["least"] for r in rows]).reshape(-1, len(LENGTHS)),
    )


def _known(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rejected = [x for found in _predict(model, iter([batch])) for x in found.column("rejected").to_pylist()]
        yield batch.filter(pa.array([not x for x in rejected], pa.bool_()))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows whose text is not rejected, with all their columns."""
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(partial(_known, model), docs.schema)


def _predict(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("text")
        for texts in slices(column, 1 << 19):
            for first in range(texts.first, texts.first + len(texts), 200):
                rows = column.slice(first, min(200, texts.first + len(texts) - first))
                languages, score, rejected = model.predict([t or "" for t in rows.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(rows)), pa.array(languages, pa.string()), pa.array(score), pa.array(rejected)],
                    names=["doc_id", "lang_pred", "score", "rejected"],
                )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every document: doc_id, lang_pred, score (0 to 1) and rejected.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    texts and texts without a letter are ``und``, score 0 and rejected.  A
    model that has seen no language calls every text ``und`` and rejects no
    others.  Between equally near languages the first by name wins.  Repeated
    rows come back repeated.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predict, model), "doc_id long, lang_pred string, score double, rejected boolean"
    )


def predict_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, by a model that has not seen the held-out quarter."""
    docs = read_documents(spark, root, "doc_id", "text", "lang")
    model = fit_languages(docs.filter(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
