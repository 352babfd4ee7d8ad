"""Mixing sources to target weights by subset-sum budget fitting.

Every source has a budget of words.  Whole repetitions of the source fill as
much of it as they can; what is left is filled by a subset of the source's
documents whose sizes add up to it.  Documents of one size are
interchangeable, so the subset is planned on the histogram of sizes, never on
the documents: a proportional share of each size first, then a bounded
knapsack for the rest.  A seeded order picks the documents of each size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.stages import WORD_PATTERN, materialise, number_rows, read_documents

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
# The knapsack fits this many words exactly, whatever the sizes.  Where a source has few sizes it fits more:
# its table of sums, a bit per word and step, may have this many bits.
KNAPSACK_WORDS = 1 << 16
KNAPSACK_BITS = 1 << 30
# Documents of one source and size are ranked in hashed buckets of about this many rows.
BUCKET_ROWS = 2000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def share_budget(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Split ``total`` by weight, no share above ``max_repeats`` times its size.

    What a capped share leaves goes to the others by weight, until none is
    above its cap.  If every source is capped, the rest of the total is unused.
    """
    targets = [0.0] * len(sizes)
    open_ = list(range(len(sizes)))
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def _fill(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, rest: int, exact: int) -> np.ndarray:
    """Take more documents, ``rest`` words at most: single ones, largest first, until a knapsack can fit what is left."""
    order = np.argsort(-sizes)
    # Room is left for the knapsack at first; then any document that fits will do.
    for room in (exact // 2, 0):
        before = None
        while rest > exact and rest != before:
            before = rest
            for i in order:
                if rest > exact and taken[i] < counts[i] and sizes[i] <= rest - room:
                    taken[i] += 1
                    rest -= int(sizes[i])
    rest = min(rest, exact)
    # reach: bit s is set if the documents so far can add up to s.
    reach, mask, steps = 1, (1 << (rest + 1)) - 1, []
    for i in order[::-1]:
        spare, chunk = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while spare > 0 and not reach >> rest & 1:
            n = min(chunk, spare)
            steps.append((i, n, reach))
            reach |= reach << (n * int(sizes[i])) & mask
            spare, chunk = spare - n, chunk * 2
    at = reach.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(sizes[i])
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that they add up to ``budget`` or just below.

    ``sizes`` are distinct and positive.  Each size gives its proportional
    share, and a bounded knapsack finds the largest sum that fits into the
    rest.  Where that misses the budget and the knapsack can take all of it,
    the shares are given up for the nearest sum there is.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    steps = sum(int(n).bit_length() for n in counts)
    exact = max(KNAPSACK_WORDS, KNAPSACK_BITS // steps)
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    taken = _fill(sizes, counts, taken, budget - int((sizes * taken).sum()), exact)
    if int((sizes * taken).sum()) < budget <= exact:
        taken = _fill(sizes, counts, np.zeros_like(taken), budget, exact)
    return taken


def plan_source(pdf: pd.DataFrame) -> pd.DataFrame:
    """The number of documents to take once more, for each size of one source."""
    positive = pdf[pdf["size"] > 0]
    extra = pd.Series(0, index=pdf.index, dtype="int64")
    if len(positive):
        budget = int(round(pdf["target"].iloc[0] - pdf["repeats"].iloc[0] * pdf["source_size"].iloc[0]))
        extra[positive.index] = fit_budget(positive["size"].to_numpy(), positive["n"].to_numpy(), max(0, budget))
    return pdf.assign(extra=extra)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    share: float = 1.0,
    seed: int = SEED,
    row_key: str | None = None,
) -> DataFrame:
    """Every document with the number of its words that the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  ``weights`` go to the sources in code-point order, null last,
    repeating; together the targets are ``share`` of all words, and none is
    above ``max_repeats`` times its source's size.  Returns doc_id, size,
    source_size, target, taken (words, repetitions counted), copies (how often
    the mix has the document) and source.  Null and empty texts have size 0
    and no copies; repeated rows are each a document; an empty table gives an
    empty result.  The same rows give the same mix.  If ``row_key`` names a column
    of unique numbers, the result has it too, as row_key.

    The driver holds one row per source.  Planning takes one row per source
    and size; only documents are ranked, in hashed buckets of bounded size.
    """
    keys = ["row_key"] if row_key else []
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *(F.col(row_key).alias(k) for k in keys))
    sized = materialise(sized, "mix-sizes")
    histogram = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in totals]
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], s, t, int(t // s) if s else 0) for r, s, t in zip(totals, sizes, targets)],
        "source string, source_size long, target double, repeats long",
    )
    by_size = (
        histogram.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")))
        .drop("plan_source")
        .groupBy("source")
        .applyInPandas(
            plan_source,
            "source string, size long, n long, source_size long, target double, repeats long, extra long",
        )
    )
    by_size = materialise(by_size, "mix-plan").select(
        F.col("source").alias("plan_source"), F.col("size").alias("plan_size"),
        "n", "source_size", "target", "repeats", "extra",
    )
    draw = F.xxhash64(F.lit(seed), "doc_id")
    buckets = F.ceil(F.col("n") / BUCKET_ROWS)
    drawn = (
        sized.join(by_size, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")))
        .drop("plan_source", "plan_size")
        .withColumn("draw", draw)
        .withColumn("bucket", F.pmod(F.shiftright(F.col("draw"), 20), buckets))
    )
    group = ["source", "size"]
    counts = drawn.groupBy(*group, "bucket").agg(F.count("*").alias("in_bucket"))
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("source").alias("b_source"), F.col("size").alias("b_size"), F.col("bucket").alias("b_bucket"),
        F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("before"),
    )
    rank = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy("draw", "doc_id", *keys))
    chosen = F.col("before") + F.col("rank") <= F.col("extra")
    copies = F.when(F.col("size") > 0, F.col("repeats") + chosen.cast("long")).otherwise(0)
    return (
        drawn.withColumn("rank", rank)
        .join(
            counts,
            F.col("source").eqNullSafe(F.col("b_source"))
            & (F.col("size") == F.col("b_size")) & (F.col("bucket") == F.col("b_bucket")),
        )
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("size") * copies).alias("taken"), copies.alias("copies"), "source", *keys,
        )
    )


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with all their columns and how often it has each (``copies``)."""
    docs, key = number_rows(docs, "mix-rows")
    mix = mix_sources(docs, row_key=key, **options).filter("copies > 0")
    mix = mix.select(F.col("row_key").alias("mixed_row"), F.col("copies").alias("mixed_copies"))
    mixed = docs.join(mix, docs[key] == mix["mixed_row"])
    return mixed.select(*(docs[c] for c in docs.columns if c not in ("copies", key)), mix["mixed_copies"].alias("copies"))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: how many words of each the training mix takes."""
    return mix_sources(read_documents(spark, root, "doc_id", "text", "source"))
