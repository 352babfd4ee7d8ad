"""Benchmark passages in training texts, found by spaced seeds.

A spaced seed is a mask laid over consecutive words: words under its gaps are
ignored, the others are hashed.  A passage in which some words were replaced
still agrees with the original under one of the masks at some position.  Each
such hit is verified word by word around it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.kernels import BASE, mix, slices
from martlake.llm.stages import bound_batches, materialise, read_documents

# Words under a 1 are hashed, words under a 0 may differ.
# Light masks find short items with several changes; what they hit by chance is sorted out by counting.
MASKS = ("1111", "11011", "1010011")
MIN_ITEM_WORDS = 5
# A document leaks an item if at least this part of the item's words stands in it in place.
LEAKED_PERCENT = 50
MIN_MATCHED_WORDS = 7
# Benchmarks are searched for in blocks of about this many words, which bounds what tasks are sent.
BLOCK_WORDS = 1_000_000
# Bits of the seed filter for each seed, and hits that are compared at once.
FILTER_SPREAD = 16
HIT_WORDS = 1 << 20

LEAKS = "doc_id long, item_id long, matched_words int, item_words int, first_word int, end_word int"


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the ones of ``mask``, for every position at which it fits."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), len(mask), np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1" and n > 0:
            total = total * np.uint64(BASE) + words[i : i + n]
    return mix(total)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def words_needed(length: int | np.ndarray) -> int | np.ndarray:
    """Words of an item that must stand in a text in place."""
    return np.maximum(np.minimum(MIN_MATCHED_WORDS, length), -(-LEAKED_PERCENT * length // 100))


class Benchmark:
    """Seeds of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]]):
        column = pa.array([text for _, text in items], pa.string())
        self.ids, self.words = [item for item, _ in items], []
        for texts in slices(column):
            hashes, firsts = texts.word_hashes(lower=True)
            self.words += [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.concatenate(self.words) if self.words else np.zeros(0, np.uint64)
        long_enough = [i for i, words in enumerate(self.words) if len(words) >= MIN_ITEM_WORDS]
        found = [(seed_hashes(self.words[i], mask), i) for i in long_enough for mask in MASKS]
        self.seeds = np.concatenate([seeds for seeds, _ in found]) if found else np.zeros(0, np.uint64)
        items_ = np.repeat([i for _, i in found], [len(seeds) for seeds, _ in found]).astype(np.int64)
        places = expand(np.zeros(len(found), np.int64), np.array([len(seeds) for seeds, _ in found], np.int64))
        order = np.argsort(self.seeds)
        self.seeds, self.items, self.places = self.seeds[order], items_[order], places[order]
        self.shift = np.uint64(64 - max(10, int(FILTER_SPREAD * len(self.seeds)).bit_length()))
        self.filter = np.zeros(1 << (64 - int(self.shift)), bool)
        self.filter[self.seeds >> self.shift] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, item and position in the item of every seed that ``words`` share with an item."""
        rows = []
        for mask in MASKS:
            found = seed_hashes(words, mask)
            maybe = np.flatnonzero(self.filter[found >> self.shift])
            low, high = np.searchsorted(self.seeds, found[maybe]), np.searchsorted(self.seeds, found[maybe], side="right")
            seed = expand(low, high - low)
            rows.append((np.repeat(maybe, high - low), self.items[seed], self.places[seed]))
        return tuple(np.concatenate(x) for x in zip(*rows))

    def likely(self, words: np.ndarray, firsts: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Documents with the hits that can add up to a leak: the item's words in place, over all shifts, are enough."""
        at, item, place = self.hits(words)
        doc = np.searchsorted(firsts, at, side="right") - 1
        # Hits of one item at one shift belong together.
        shifts = np.stack([doc, item, at - firsts[doc] - place], axis=1)
        shifts, of_hit = np.unique(shifts, axis=0, return_inverse=True)
        doc_, item_, shift = shifts.T
        equal = np.zeros(len(shifts), np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(self.lengths[item_]) // HIT_WORDS)) + 1
        for part in np.split(np.arange(len(shifts)), cuts):
            lengths = self.lengths[item_[part]]
            owner = np.repeat(part, lengths)
            in_text = expand(firsts[doc_[part]] + shift[part], lengths)
            inside = (in_text >= firsts[doc_[owner]]) & (in_text < firsts[doc_[owner] + 1])
            same = words[np.where(inside, in_text, 0)] == self.flat[expand(self.starts[item_[part]], lengths)]
            equal += np.bincount(owner[inside & same], minlength=len(shifts))
        _, pair = np.unique(shifts[:, :2], axis=0, return_inverse=True)
        enough = np.bincount(pair, equal)[pair] >= words_needed(self.lengths[item_])
        by_doc = defaultdict(list)
        for k in np.flatnonzero(enough[of_hit]):
            by_doc[int(doc[k])].append((int(at[k] - firsts[doc[k]]), int(item[k]), int(place[k])))
        return by_doc


def aligned_words(equal: np.ndarray, hit: int) -> tuple[int, int]:
    """The stretch around ``hit`` worth keeping: a match gains 1, a difference costs 1, and the sum is greatest; the longest of several."""
    gain = np.where(equal, 1, -1)
    right = np.cumsum(gain[hit:])[::-1]
    left = np.append(0, np.cumsum(gain[:hit][::-1]))[::-1]
    return int(left.argmax()), hit + len(right) - int(right.argmax())


def leaks(words: np.ndarray, hits: list[tuple[int, int, int]], benchmark: Benchmark) -> Iterator[tuple[int, int, int, int, int]]:
    """(item, matched words, item words, first word, end word) of every item that a document leaks."""
    by_item = defaultdict(set)
    for at, item, place in hits:
        by_item[item].add((at - place, place))
    for item, places in by_item.items():
        text = benchmark.words[item]
        found, seen = np.zeros(len(text), bool), {}
        first, last = len(words), 0
        for shift, place in sorted(places):
            if shift in seen and seen[shift][0] <= place < seen[shift][1]:
                continue
            a, b = max(0, -shift), min(len(text), len(words) - shift)
            equal = text[a:b] == words[a + shift : b + shift]
            start, end = aligned_words(equal, place - a)
            seen[shift] = (a + start, a + end)
            found[a + start : a + end] |= equal[start:end]
            first, last = min(first, a + start + shift), max(last, a + end + shift)
        matched = int(found.sum())
        if matched >= words_needed(len(text)):
            yield item, matched, len(text), first, last


def _leaks_of(benchmark: Benchmark, ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
    """The leaks of a batch of texts, a row per document and item."""
    rows = []
    for texts in slices(column):
        words, firsts = texts.word_hashes(lower=True)
        if not len(words) or not len(benchmark.seeds):
            continue
        # A mask may reach into the next document; the comparison word by word does not.
        for doc, hits in benchmark.likely(words, firsts).items():
            for item, *figures in leaks(words[firsts[doc] : firsts[doc + 1]], hits, benchmark):
                rows.append((ids[texts.first + doc].as_py(), benchmark.ids[item], *figures))
    names = [field.split()[0] for field in LEAKS.split(", ")]
    kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def _search(items: list[tuple[int, str]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    benchmark = Benchmark(items)
    for batch in batches:
        yield _leaks_of(benchmark, batch.column("doc_id"), batch.column("text"))


def _clean(items: list[tuple[int, str]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    benchmark = Benchmark(items)
    for batch in batches:
        rows = pa.array(range(batch.num_rows), pa.int64())
        clean = np.ones(batch.num_rows, bool)
        clean[_leaks_of(benchmark, rows, batch.column("text")).column("doc_id").to_numpy()] = False
        yield batch.filter(pa.array(clean))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about BLOCK_WORDS words."""
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = materialise(items, "benchmark")
    words = items.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = max(1, math.ceil(words / BLOCK_WORDS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        yield [(r["item_id"], r["text"]) for r in items.filter(block == i).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document contains, in whole or for the most part, with single words changed or not.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns a row per document and item:
    doc_id, item_id, matched_words, item_words, and the words of the document
    from first to end (exclusive) between which they lie.  A-Z counts as lower
    case.  An item counts if half of its words, and seven, stand in the text in
    place; one of up to seven words only if none is changed.  Null and empty
    texts leak nothing, and items of fewer than MIN_ITEM_WORDS words are
    ignored: they occur by chance.  Repeated rows
    give repeated results.  Documents are read once per block of the benchmark.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return reduce(DataFrame.union, (docs.mapInArrow(partial(_search, items), LEAKS) for items in _blocks(benchmark)))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text leaks no benchmark item, with all their columns; rows with null or empty texts stay."""
    bound_batches(docs.sparkSession)
    for items in _blocks(benchmark):
        docs = docs.mapInArrow(partial(_clean, items), docs.schema)
    return docs


def find_document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items leaked by the documents."""
    return find_leaks(read_documents(spark, root, "doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
