"""Quality rules on repetition within a document, from suffix arrays.

Sorting all suffixes of a text puts repeats next to each other.  The longest
common prefix with a neighbour is the longest passage at that position which
also stands elsewhere in the text; the union of those passages is the part of
the text that is repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martlake.llm.kernels import IS_CONTINUATION, IS_SPACE, Texts, mix, slices
from martlake.llm.stages import bound_batches, read_documents

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(SYMBOLS)] = True


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a document worth keeping."""

    min_words: int = 10
    # Words in short windows that occur twice or more, of all words.
    window_words: int = 5
    max_window_percent: int = 20
    # Passages of this length or more that occur twice or more: the part of the
    # text they cover, and the longest one, of all words.  Their words are also in
    # repeated windows, and a passage covers at least two places, so each limit only
    # matters if it is well below the one before it.
    passage_words: int = 8
    max_covered_percent: int = 12
    max_longest_percent: int = 5


def longest_repeats(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest passage from there on that also stands elsewhere in its document.

    The suffixes of all documents are sorted at once by doubling: ranks by the
    first 1, 2, 4, ... words, until no two suffixes of a document are equal.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    _, rank = np.unique(words, return_inverse=True)
    levels = [np.unique(doc * n + rank, return_inverse=True)[1]]
    end = firsts[1:][doc]
    while levels[-1].max() < n - 1:
        width = 1 << (len(levels) - 1)
        next_ = np.arange(n) + width
        follows = np.where(next_ < end, levels[-1][np.minimum(next_, n - 1)] + 1, 0)
        levels.append(np.unique(levels[-1] * (n + 1) + follows, return_inverse=True)[1])
    order = np.argsort(levels[-1])
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = np.minimum(a + common, n - 1), np.minimum(b + common, n - 1)
        same = (a + common < end[a]) & (b + common < end[b]) & (levels[k][i] == levels[k][j])
        common += same.astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def covered_words(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any of the spans."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    data, n = texts.data, len(texts.data)
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < n]
    ends = np.minimum(np.append(starts[1:], n), n)
    ends = ends - (data[ends - 1] == 10)
    written = np.append(0, np.cumsum(~IS_SPACE[data]))
    full = written[ends] > written[starts]
    starts, ends = starts[full], ends[full]
    doc = np.searchsorted(texts.offsets, starts, side="right") - 1
    lines = mix(texts.hash_spans(starts, ends) + mix(doc.astype(np.uint64)))
    _, first = np.unique(lines, return_index=True)
    return np.bincount(doc, minlength=len(texts)) - np.bincount(doc[first], minlength=len(texts))


def measure(texts: Texts, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The measures of each document, by column name."""
    words, firsts = texts.word_hashes()
    n_words = np.diff(firsts)
    longest = longest_repeats(words, firsts)
    in_window = np.flatnonzero(longest >= rules.window_words)
    in_passage = np.flatnonzero(longest >= rules.passage_words)
    repeated = covered_words(in_window, np.full(len(in_window), rules.window_words), len(words))
    covered = covered_words(in_passage, longest[in_passage], len(words))
    longest_of = np.zeros(len(texts), np.int64)
    full = np.flatnonzero(n_words)
    if len(full):
        longest_of[full] = np.maximum.reduceat(longest, firsts[full])
    space = IS_SPACE[texts.data]
    out = {
        "n_words": n_words,
        "word_chars": _per_document(~space & ~IS_CONTINUATION[texts.data], texts.offsets),
        "n_symbols": _per_document(IS_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": duplicate_lines(texts) if len(texts.data) else np.zeros(len(texts), np.int64),
        "n_repeat_words": _per_document(repeated, firsts),
        "n_covered_words": _per_document(covered, firsts),
        "longest_repeat": longest_of,
    }
    out["base_failed"] = (n_words < rules.min_words) | (100 * out["n_repeat_words"] > rules.max_window_percent * n_words)
    out["kept"] = (
        ~out["base_failed"]
        & (100 * out["n_covered_words"] <= rules.max_covered_percent * n_words)
        & (100 * np.where(longest_of >= rules.passage_words, longest_of, 0) <= rules.max_longest_percent * n_words)
    )
    return out


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_covered_words", "longest_repeat")


def _judge(rules: RepetitionRules, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            found = measure(texts, rules)
            names = [*COUNTS, "base_failed", "kept", *MORE_COUNTS]
            columns = [pa.array(found[x] if found[x].dtype == bool else found[x].astype(np.int64)) for x in names]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(texts)), *columns], names=["doc_id", *names])


def judge_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Repetition measures of every document and whether the rules keep it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words (words in repeated short windows), base_failed
    (too short, or too many of those), kept, n_covered_words (words in
    repeated passages) and longest_repeat.  Null and empty texts have zero of
    everything and are too short.  Repeated rows come back repeated.
    """
    bound_batches(docs.sparkSession)
    schema = ", ".join(
        ["doc_id long", *(f"{x} long" for x in COUNTS), "base_failed boolean", "kept boolean", *(f"{x} long" for x in MORE_COUNTS)]
    )
    return docs.select("doc_id", "text").mapInArrow(partial(_judge, rules), schema)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Repetition rules applied to all documents."""
    return judge_repetition(read_documents(spark, root, "doc_id", "text"))
