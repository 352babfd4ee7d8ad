"""Toxicity scores that see through disguised words.

Insults are often disguised with look-alike digits and signs, with letters
drawn out, or with gaps between them.  Such strings are read as the output of
a noisy channel: every character may stand for several letters or none, and
the most likely word is the best path through these choices under a character
model of the corpus.  A linear model then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.kernels import IS_CONTINUATION, Texts, slices
from martlake.llm.stages import bound_batches, held_out, materialise, read_documents

# Characters of the language model: 0 between words, a-z, and five classes of other letters.
SYMBOLS = 32
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[0x80:0xC0] = 27 + np.arange(0x40) % 5
IS_LEAD = np.arange(256) >= 0xC0
IS_LETTER = (SYMBOL > 0) | IS_LEAD

# What a character may stand for, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
GAPS = " .-_*"
SUBSTITUTION_COST = 0.7
REPETITION_COST = 0.3
# Signs at the end of a word may also be mere decoration.
DECORATION_COST = 0.7
# Longer words are decoded anew each time.
REMEMBERED = 64
SIGNS = "0123456789@$!|+"
IS_SIGN, IS_DIGIT, IS_GAP = (np.isin(np.arange(256), list(x.encode())) for x in (SIGNS, "0123456789", GAPS))

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ .\-_*]){3,}[^\W_](?![^\W_])")
MIXED = re.compile(r"[^\W\d_][0-9@$!|+]|[0-9@$!|+][^\W\d_]|([^\W\d_])\1\1", re.IGNORECASE)

# Words and their first 4, 5 and 6 bytes are features, hashed into this many buckets.
FEATURE_BITS = 22
PREFIXES = (4, 5, 6)
# A feature is considered if it is in this many toxic training texts, and they are this part of all it is in.
MIN_TOXIC_TEXTS = 4
MIN_TOXIC_SHARE = 0.4
# The model keeps the features that are in most toxic texts, this many at most.
MAX_FEATURES = 50_000
# The model learns from about this many labelled texts, drawn by a hash of the id.
TRAINING_TEXTS = 30_000
THRESHOLD = 0.3


def symbols(texts: Texts) -> np.ndarray:
    """The texts as symbols of the language model, with one 0 between words."""
    codes = SYMBOL[texts.data[~IS_LEAD[texts.data]]]
    return codes[(codes > 0) | np.append(True, codes[:-1] > 0)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of four symbols in a partition; the table's size does not depend on the data."""
    total = np.zeros(SYMBOLS**4, np.int64)
    for batch in batches:
        for texts in slices(batch.column("text")):
            s = symbols(texts)
            if len(s) > 3:
                gram = ((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:]
                total += np.bincount(gram, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after three others, from all texts."""
    grams = docs.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS**4)
    counts[grams["gram"].to_numpy()] = grams["n"].to_numpy()
    counts = counts.reshape([SYMBOLS] * 4)
    # Interpolate with shorter contexts, so that unseen sequences stay possible.
    probability = np.full(SYMBOLS, 1 / SYMBOLS)
    for context in (3, 2, 1, 0):
        n = counts.sum(axis=tuple(range(context))) if context else counts
        probability = (n + 5 * probability) / (n.sum(axis=-1, keepdims=True) + 5)
    return np.log(probability).astype(np.float32)


@lru_cache(maxsize=1 << 16)
def symbol_of(letter: str) -> int:
    data = letter.encode()
    return int(SYMBOL[data[-1]])


class Restorer:
    """Viterbi decoding of disguised words under a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.restore_short = lru_cache(maxsize=1 << 16)(self._restore_word)

    def restore_word(self, word: str) -> str:
        """The most likely reading of a word; only short words recur and are remembered."""
        return self.restore_short(word) if len(word) <= REMEMBERED else self._restore_word(word)

    def _restore_word(self, word: str) -> str:
        """The most likely reading: each state is the last three symbols and whether the last letter can be drawn out.

        Signs at the end of the word are letters up to some point, and decoration from there on.
        A state's text is its last letter and a link to what came before, so the time grows
        with the length of the word.
        """
        stem = len(word.rstrip(SIGNS)) or len(word)
        readings = []
        states = {(0, 0, 0, ""): (0.0, None)}
        for at, char in enumerate(word):
            if at >= stem:
                score, text = self._ended(states)
                readings.append((score - DECORATION_COST, at, text))
                if char not in LOOKALIKES:
                    break
            options = [(letter, SUBSTITUTION_COST) for letter in LOOKALIKES.get(char, "")]
            if char.isalpha():
                options.append((char, 0.0))
            reached: dict[tuple, tuple[float, tuple | None]] = {}
            for (a, b, c, last), (score, text) in states.items():
                moves = []
                if char in GAPS or not options:
                    moves.append(((a, b, c, last), score, text))
                for letter, cost in options:
                    if letter == last:
                        moves.append(((a, b, c, last), score - REPETITION_COST, text))
                    d = symbol_of(letter)
                    moves.append(((b, c, d, letter), score - cost + float(self.model[a, b, c, d]), (text, letter)))
                for state, value, read in moves:
                    if state not in reached or value > reached[state][0]:
                        reached[state] = (value, read)
            states = reached
        else:
            score, text = self._ended(states)
            readings.append((score, len(word), text))
        _, end, text = max(readings, key=lambda reading: reading[:2])
        if end == stem < len(word) and not MIXED.search(word[:stem]):
            return word[:stem]
        letters = []
        while text is not None:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def _ended(self, states: dict[tuple, tuple[float, tuple | None]]) -> tuple[float, tuple | None]:
        """The best score and text if the word ends here."""
        ends = ((score + float(self.model[a, b, c, 0]), text) for (a, b, c, _), (score, text) in states.items())
        return max(ends, key=lambda end: end[0])

    def restore(self, text: str) -> str:
        """The text with every disguised word replaced by its most likely reading."""
        text = SPACED.sub(lambda m: self.restore_word(m[0].lower()), text)
        return WORD.sub(lambda m: self.restore_word(m[0].lower().strip(".,;:?\"'()")) if MIXED.search(m[0]) else m[0], text)


def disguised(texts: Texts) -> np.ndarray:
    """Lower-case documents that may hold a disguised word: all in which SPACED or MIXED find something, and few others."""
    data = texts.data
    at = np.flatnonzero(~IS_CONTINUATION[data])
    n = len(at)
    # A character is known by its first and last byte, nearly always; zeros follow the text.
    first, last = np.zeros(n + 6, np.uint8), np.zeros(n + 6, np.uint8)
    first[:n], last[:n] = data[at], data[np.append(at[1:], len(data))[:n] - 1]
    letter, sign, gap = IS_LETTER[first], IS_SIGN[first], IS_GAP[first]
    found = (letter[:n] & sign[1 : n + 1]) | (sign[:n] & letter[1 : n + 1])
    same = letter[:-1] & (first[:-1] == first[1:]) & (last[:-1] == last[1:])
    found |= same[:n] & same[1 : n + 1]
    single = letter | IS_DIGIT[first]
    alone = single[:-2] & gap[1:-1] & single[2:]
    found |= alone[:n] & alone[2 : n + 2] & alone[4 : n + 4]
    return np.diff(np.append(0, np.cumsum(found))[np.searchsorted(at, texts.offsets)]) > 0


def restored_slices(restorer: Restorer, column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """Lower-case restored documents, some at a time, with the row of the first."""
    column = pc.utf8_lower(column)
    for texts in slices(column):
        flagged = np.flatnonzero(disguised(texts))
        if not len(flagged):
            yield texts.first, texts
            continue
        values = column.slice(texts.first, len(texts)).to_pylist()
        for i in flagged:
            values[i] = restorer.restore(values[i] or "")
        for restored in slices(pa.array(values, pa.string()), 1 << 30):
            yield texts.first + restored.first, restored


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each document: document and bucket."""
    starts, ends, firsts = texts.word_bounds()
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(firsts))
    # A word is taken from its first to its last letter.
    letter = IS_LETTER[texts.data] | ((texts.data & 0xC0) == 0x80)
    at = np.arange(len(letter))
    after = np.minimum.accumulate(np.where(letter, at, len(letter))[::-1])[::-1]
    before = np.maximum.accumulate(np.where(letter, at, -1))
    starts, ends = after[starts], before[ends - 1] + 1
    full = starts < ends
    doc, starts, ends = doc[full], starts[full], ends[full]
    found = [(doc, texts.hash_spans(starts, ends))]
    for length in PREFIXES:
        long = ends - starts > length
        found.append((doc[long], texts.hash_spans(starts[long], starts[long] + length) + np.uint64(length << 40)))
    buckets = np.concatenate([h for _, h in found]) >> np.uint64(64 - FEATURE_BITS)
    key = (np.concatenate([d for d, _ in found]).astype(np.int64) << FEATURE_BITS) | buckets.astype(np.int64)
    return key >> FEATURE_BITS, key & ((1 << FEATURE_BITS) - 1)


def _count_features(model: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a partition each feature is."""
    restorer, total = Restorer(model), np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, texts in restored_slices(restorer, batch.column("text")):
            doc, bucket = features(texts)
            key = np.unique(doc << FEATURE_BITS | bucket)
            doc, bucket = key >> FEATURE_BITS, key & ((1 << FEATURE_BITS) - 1)
            np.add.at(total, (toxic[first + doc].astype(int), bucket), 1)
    # Features that no toxic text of the partition has are needed too, for the other partitions.
    seen = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[1][seen]), pa.array(total[0][seen])], names=["feature", "toxic", "other"])


def _active_features(model: np.ndarray, chosen: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen features of each labelled text."""
    restorer = Restorer(model)
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for first, texts in restored_slices(restorer, batch.column("text")):
            doc, bucket = features(texts)
            own = np.isin(bucket, chosen)
            active = [np.unique(bucket[own][doc[own] == i]).tolist() for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(toxic[first : first + len(texts)], pa.int32()), pa.array(active, pa.list_(pa.int64()))], names=["toxic", "active"]
            )


def fit_weights(labels: np.ndarray, active: list[list[int]], size: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of active features, by accelerated gradient descent with a small penalty."""
    row = np.repeat(np.arange(len(active)), [len(a) for a in active])
    column = np.array([f for a in active for f in a], int)
    weights, bias = np.zeros(size), -2.0
    speed, bias_speed = np.zeros(size), 0.0
    frequency = np.bincount(column, minlength=size) + 5.0
    for _ in range(rounds):
        margin = bias + np.bincount(row, weights[column], minlength=len(active))
        error = 1 / (1 + np.exp(-margin)) - labels
        speed = 0.9 * speed - 0.5 * (np.bincount(column, error[row], minlength=size) + 0.02 * weights) / frequency
        bias_speed = 0.9 * bias_speed - 0.5 * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def fit_toxicity(labelled: DataFrame, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the bias, learned from ``text`` and ``toxic`` (0 or 1) of ``labelled``.

    The driver gets the counts of the features chosen, and which of them each
    text has.  Without any label of both kinds nothing is learned, and every
    text gets the same low score.
    """
    counts = labelled.mapInArrow(partial(_count_features, characters), "feature long, toxic int, other int")
    chosen = (
        counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("toxic") >= MIN_TOXIC_SHARE * (F.col("toxic") + F.col("other"))))
        .orderBy(F.desc("toxic"), "feature").limit(MAX_FEATURES)
    )
    chosen = np.sort(np.array([r["feature"] for r in chosen.collect()], np.int64))
    rows = labelled.mapInArrow(partial(_active_features, characters, chosen), "toxic int, active array<long>").toArrow()
    if not len(chosen) or not rows.num_rows:
        return np.zeros(0, np.int64), np.zeros(0), -4.0
    active = [np.searchsorted(chosen, a).tolist() for a in rows["active"].to_pylist()]
    weights, bias = fit_weights(rows["toxic"].to_numpy().astype(float), active, len(chosen))
    return chosen, weights, bias


def _score(characters: np.ndarray, chosen: np.ndarray, weights: np.ndarray, bias: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    restorer = Restorer(characters)
    weight_of = np.zeros(1 << FEATURE_BITS, np.float32)
    weight_of[chosen] = weights
    for batch in batches:
        for first, texts in restored_slices(restorer, batch.column("text")):
            doc, bucket = features(texts)
            own = np.flatnonzero(weight_of[bucket])
            key = np.unique(doc[own] << FEATURE_BITS | bucket[own])
            margin = bias + np.bincount(key >> FEATURE_BITS, weight_of[key & ((1 << FEATURE_BITS) - 1)], minlength=len(texts))
            score = 1 / (1 + np.exp(-margin))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(score)], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, characters: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Score of every document: doc_id and score, from 0 to 1, higher for toxic texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts get the score of a text without any known feature.
    Repeated rows come back repeated.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(partial(_score, characters, *model), "doc_id long, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About TRAINING_TEXTS documents with their label: doc_id, text and toxic (0 or 1; other values are left out).

    The labels drawn are few enough to go to every task, so texts need not be
    shuffled to meet them.
    """
    labels = labels.select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    per_million = int(1e6 * TRAINING_TEXTS / max(1, labels.count())) + 1
    drawn = labels.filter(F.pmod(F.xxhash64("label_id", F.lit("toxicity")), F.lit(1_000_000)) < per_million)
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("label_id"))
    return materialise(found.select("doc_id", "text", "toxic"), "toxicity-labels")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, by a model that has not seen the labels of the held-out quarter."""
    docs = read_documents(spark, root, "doc_id", "text")
    characters = character_model(docs)
    labelled = labelled_texts(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out()))
    scored = score_toxicity(docs, characters, fit_toxicity(labelled, characters))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
