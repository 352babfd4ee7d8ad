"""Removal of long passages that repeat an earlier document, by recompression.

A text is compressed in rounds: first every run of one symbol gets a name,
then some pairs of neighbours do, chosen by a hash of the symbols themselves.
Names are hashes of what they stand for, so every task gives equal runs and
pairs the same name.  What happens to a symbol depends on a few words around
it only; equal passages therefore end up with equal symbols in their interior,
whatever surrounds them.

Each window of consecutive words is keyed by the longest pair of neighbouring
symbols that the window alone determines.  Neighbouring windows mostly share a
key, so a document becomes a short list of keyed stretches.  Most keys occur in
one document only and are dropped.  Stretches that agree word for word are
settled by the smallest document that has them; only where one key occurs in
different stretches are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.kernels import BASE, BASE_INVERSE, mix, powers, slices
from martlake.llm.stages import bound_batches, materialise, read_documents

WINDOW_WORDS = 50
ROUNDS = 3

STRETCH = "key long, context long, doc_id long, first int, last int"


def recompress(words: np.ndarray, firsts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols of texts after some rounds: names, lengths in words, and the words that determine each.

    ``words`` are word hashes and ``firsts`` where each document begins.  A
    symbol is the same wherever words ``low`` to ``high`` (inclusive) are; a
    range that reaches beyond its document stands for a symbol at the edge.
    Both bounds never decrease from one symbol to the next.
    """
    names, lengths = words.copy(), np.ones(len(words), np.int64)
    low, high = np.arange(len(words)), np.arange(len(words))
    opens = np.zeros(len(words) + 1, bool)
    opens[firsts] = True
    opens = opens[:-1]
    for level in range(rounds):
        if len(names) < 2:
            break
        # Runs: a symbol and the number of times it is repeated.
        starts = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | opens[1:]))
        ends = np.append(starts[1:], len(names))
        repeats = ends - starts
        lengths = np.add.reduceat(lengths, starts)
        at = np.cumsum(lengths) - lengths
        closes = np.append(opens, True)[ends]
        opens = opens[starts]
        # A run depends on both neighbours being different; at an edge, on nothing being there.
        low = np.where(opens, at - 1, low[starts - 1])
        high = np.where(closes, at + lengths, high[np.minimum(ends, len(high) - 1)])
        names = np.where(repeats > 1, mix(names[starts] * np.uint64(BASE) + repeats.astype(np.uint64)), names[starts])
        # Pairs: a symbol of the left kind and a following one of the right kind.
        right = (mix(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        joins = ~right[:-1] & right[1:] & ~opens[1:]
        heads = np.append(joins, False)
        tails = np.append(False, joins)
        # A symbol left alone depends on the neighbour it might have joined.
        before = np.where(opens, at - 1, np.append(low[:1], low[:-1]))
        after = np.where(closes, at + lengths, np.append(high[1:], high[-1:]))
        low = np.where(right & ~tails, before, low)
        high = np.where(heads, np.append(high[1:], 0), np.where(right, high, after))
        pair = mix(names[:-1] * np.uint64(BASE) + names[1:] + np.uint64(level))
        names[:-1] = np.where(joins, pair, names[:-1])
        lengths[:-1] += np.where(joins, lengths[1:], 0)
        keep = ~tails
        names, lengths, low, high, opens = names[keep], lengths[keep], low[keep], high[keep], opens[keep]
    return names, lengths, low, high


class Ranges:
    """Hashes of any range of consecutive words."""

    def __init__(self, words: np.ndarray):
        size = 1 << max(len(words), 1 << 18).bit_length()
        self.inverse = powers(BASE_INVERSE, size)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(BASE, size)[: len(words)], out=self.sums[1:])

    def hash(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.inverse[first] + (end - first).astype(np.uint64))


def smallest_in_windows(values: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """The smallest of each ``length`` consecutive values that begin at ``starts``."""
    smallest, width = values, 1
    while 2 * width <= length:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    return np.minimum(smallest[starts], smallest[starts + length - width])


def window_keys(words: np.ndarray, firsts: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """A key for each window that begins at ``starts``; equal windows have equal keys.

    The key is the longest pair of symbols determined within the window.
    Where there is none, as inside runs and periodic texts, it comes from the
    window's smallest and largest word hash, which stay the same all along
    such a text.
    """
    names, lengths, low, high = recompress(words, firsts)
    names, lengths = mix(names[:-1] * np.uint64(BASE) + names[1:]), lengths[:-1] + lengths[1:]
    low, high = low[:-1], high[1:]
    begin = np.searchsorted(low, starts, side="left")
    end = np.searchsorted(high, starts + length - 1, side="right")
    best = [(np.minimum(lengths, 31).astype(np.uint64) << np.uint64(58)) | (names >> np.uint64(6))]
    while len(best[-1]) > 1 << (len(best) - 1):
        half = 1 << (len(best) - 1)
        best.append(np.maximum(best[-1][:-half], best[-1][half:]))
        if 2 * half > length:
            break
    keys = np.zeros(len(starts), np.uint64)
    size = end - begin
    level = np.frexp(np.maximum(size, 1))[1] - 1
    for k in np.unique(level[size > 0]):
        at = np.flatnonzero((level == k) & (size > 0))
        keys[at] = np.maximum(best[k][begin[at]], best[k][end[at] - (1 << int(k))])
    bare = np.flatnonzero(size <= 0)
    if len(bare):
        low_word, high_word = (smallest_in_windows(x, length, starts[bare]) for x in (words, ~words))
        keys[bare] = mix(low_word * np.uint64(BASE) + high_word) >> np.uint64(6)
    return keys


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one key: the key, a hash of all words the run spans, and its first and last window."""
    for batch in batches:
        ids = batch.column("doc_id")
        for texts in slices(batch.column("text")):
            words, firsts = texts.word_hashes()
            counts = np.maximum(np.diff(firsts) - length + 1, 0)
            doc = np.repeat(np.arange(len(texts)), counts)
            if not len(doc):
                continue
            starts = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[doc]
            ranges = Ranges(words)
            keys = window_keys(words, firsts, length, starts)
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])))
            last = np.append(first[1:], len(keys)) - 1
            context = ranges.hash(starts[first], starts[last] + length)
            origin = firsts[doc[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[first].view(np.int64)), pa.array(context.view(np.int64)), ids.take(pa.array(doc[first] + texts.first)),
                    pa.array((starts[first] - origin).astype(np.int32)), pa.array((starts[last] - origin).astype(np.int32)),
                ],
                names=["key", "context", "doc_id", "first", "last"],
            )


def _single_windows(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each document's open stretches: key, hash of the window, document and position."""
    for batch in batches:
        ids, open_ = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("open")
        for texts in slices(batch.column("text")):
            words, firsts = texts.word_hashes()
            ranges = Ranges(words)
            mine = open_.slice(texts.first, len(texts))
            stretch = mine.flatten()
            doc = np.repeat(np.arange(len(texts)), mine.value_lengths().to_numpy())
            key, first, last = (stretch.field(x).to_numpy(zero_copy_only=False) for x in ("key", "first", "last"))
            n = last - first + 1
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            begin = at + np.repeat(firsts[doc], n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(key, n)), pa.array(ranges.hash(begin, begin + length).view(np.int64)),
                    pa.array(np.repeat(ids[texts.first + doc], n).astype(np.int64)), pa.array(at.astype(np.int32)),
                ],
                names=["key", "window", "doc_id", "at"],
            )


def repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where documents repeat a smaller doc_id: (doc_id, first, last), runs of window starts.

    A window counts if the same words, unchanged, also stand together in a
    document with a smaller doc_id.  Word positions count from 0.
    """
    stretches = materialise(docs.mapInArrow(partial(_stretches, window_words), STRETCH), "stretches")
    shared = (
        stretches.groupBy(F.col("key").alias("shared")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .filter("low < high").select("shared")
    )
    stretches = materialise(stretches.join(shared, F.col("key") == F.col("shared")).drop("shared"), "shared-stretches")
    contexts = stretches.groupBy("key", "context").agg(F.min("doc_id").alias("owner"))
    differing = (
        stretches.groupBy("key").agg(F.min("context").alias("c"), F.max("context").alias("d")).filter("c <> d")
        .select(F.col("key").alias("open_key"))
    )
    contexts = contexts.join(differing, F.col("key") == F.col("open_key"), "left").select(
        F.col("key").alias("k"), F.col("context").alias("c"), "owner", F.col("open_key").isNotNull().alias("is_open")
    )
    settled = materialise(
        stretches.join(contexts, (F.col("key") == F.col("k")) & (F.col("context") == F.col("c")))
        .filter("doc_id > owner OR is_open").select("doc_id", "key", "first", "last", (F.col("doc_id") > F.col("owner")).alias("repeated")),
        "settled",
    )
    open_ = settled.filter("NOT repeated").groupBy(F.col("doc_id").alias("open_id")).agg(F.collect_list(F.struct("key", "first", "last")).alias("open"))
    single = (
        docs.join(open_, F.col("doc_id") == F.col("open_id")).select("doc_id", "text", "open")
        .mapInArrow(partial(_single_windows, window_words), "key long, window long, doc_id long, at int")
    )
    owners = (
        single.groupBy(F.col("key").alias("k"), F.col("window").alias("w")).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"))
        .filter("owner < other").select("k", "w", "owner")
    )
    late = single.join(owners, (F.col("key") == F.col("k")) & (F.col("window") == F.col("w"))).filter("doc_id > owner")
    return settled.filter("repeated").select("doc_id", "first", "last").union(late.select("doc_id", "at", "at"))


def _cut(window_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words of repeated windows from each text."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, first, last in zip(batch.column("text"), batch.column("firsts"), batch.column("lasts")):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if first.is_valid and len(words):
                depth = np.zeros(len(words) + 1, int)
                np.add.at(depth, np.minimum(first.values.to_numpy(), len(words)), 1)
                np.add.at(depth, np.minimum(last.values.to_numpy() + window_words, len(words)), -1)
                stay = np.cumsum(depth[:-1]) == 0
                words = [words[i] for i in np.flatnonzero(stay)]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages that a document with a smaller doc_id has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A word
    goes if it lies in a window of ``window_words`` words that also stands in
    a document with a smaller doc_id; windows are judged on the given texts,
    not on what is left of them.  Returns one row per row: doc_id, n_words,
    n_removed and kept_text (the words left, one space apart).  Null and empty
    texts have no words.  Rows that share a doc_id never repeat each other; a
    row without one loses nothing and takes nothing from others.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Both uses of the named rows read the same columns by doc_id, so Spark shuffles the texts once.
    named = docs.filter("doc_id IS NOT NULL")
    by_doc = repeated_passages(named, window_words).groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    by_doc = by_doc.select("found_id", F.col("runs.first").alias("firsts"), F.col("runs.last").alias("lasts"))
    found = named.join(by_doc, F.col("doc_id") == F.col("found_id"), "left").select("doc_id", "text", "firsts", "lasts")
    nameless = docs.filter("doc_id IS NULL").select("doc_id", "text", *(F.lit(None).cast("array<int>").alias(x) for x in ("firsts", "lasts")))
    return found.union(nameless).mapInArrow(partial(_cut, window_words), "doc_id long, n_words long, n_removed long, kept_text string")


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    cut = remove_repeated_passages(read_documents(spark, root, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
