"""Near-duplicate documents by a set similarity join over chosen-path trees.

Every document is a set of word shingles.  A tree sends each document down a
path of minwise tokens: at every level, documents whose sets have the same
smallest shingle under that level's hash stay together.  Branching stops as
soon as a node is small, and the documents of a small node are compared
exhaustively.  Two similar sets share a path with high probability, and
independent trees repeat the attempt until hardly any pair is missed.

A tree laid out flat is a sorted list of paths, so all trees are built by one
range-partitioned sort, which also splits any hot node over many tasks.

Identical sets are collapsed before the trees are built.  In nodes of many
near copies each document proposes only a few partners.  Once those links are
confirmed and joined into components, documents that still stand apart from
the main component of such a node are compared with all of that component and
with each other, on full sets and in blocks of bounded size, so no link
between components is lost to that economy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.kernels import mix, slices, windows
from martlake.llm.stages import bound_batches, materialise, number_rows, read_documents
from martlake.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# A pair at the similarity threshold that stays together for d levels of a tree does
# so with probability 0.8**d; sixteen trees miss it with (1 - 0.8**d)**16.
TREES = 16
DEPTH = 8
NODE_ROWS = 256
PARTNERS = 4
# Rows of the sorted forest that a task holds at a time.
BUFFER_ROWS = 1 << 16

# Minwise coordinates: the first TREES * DEPTH choose the paths, all give a bit to the sketch.
COORDINATES = 256
FLIPS = (mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) + np.uint64(1 << 20)).astype(np.uint32) | np.uint32(1)

SIGNATURE = "doc_id long, n_shingles long, digest binary, tokens binary, sketch binary"
FOREST_OUT = "a long, b long, differ int, node long"


def shingle_sets(hashes: np.ndarray, firsts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each document; a shorter text is one shingle, an empty one none."""
    grams = windows(hashes, words)
    for first, last in zip(firsts[:-1], firsts[1:]):
        n = last - first
        if n >= words:
            yield np.unique(grams[first : last - words + 1])
        else:
            yield windows(hashes[first:last], n) + np.uint64(n) if n else np.zeros(0, np.uint64)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each coordinate's hash."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        block = (low[at : at + 512, None] ^ FLIPS) * FACTORS
        np.minimum(smallest, block.min(axis=0), out=smallest)
    return smallest


def _signatures(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("tokens", pa.binary()), ("sketch", pa.binary())])
    for batch in batches:
        ids = batch.column("doc_id")
        for texts in slices(batch.column("text")):
            counts, digests, tokens, sketches = [], [], [], []
            for shingles in shingle_sets(*texts.word_hashes(lower=True), words):
                counts.append(len(shingles))
                if not len(shingles):
                    digests.append(None), tokens.append(None), sketches.append(None)
                    continue
                smallest = minwise(shingles)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                tokens.append(smallest[: TREES * DEPTH].astype(">u4").tobytes())
                sketches.append(np.packbits((smallest * np.uint32(0x9E3779B1)) >> np.uint32(31)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(texts.first, len(texts)), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.binary()), pa.array(sketches, pa.binary())],
                schema=schema,
            )


def _fixed(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    """A binary column whose values all have the same length, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _most_differing(percent: int) -> int:
    """Sketch bits in which a pair at the threshold may differ: five deviations above the mean."""
    p = (1 - percent / 100) / 2
    return int(COORDINATES * p + 5 * (COORDINATES * p * (1 - p)) ** 0.5) + 1


def _nodes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node of every row of a sorted forest: its first row, its end, and the length of its path.

    A node is the shortest path that at most NODE_ROWS rows share.  Rows that
    are still more at full depth are cut into blocks, marked by a negative length.
    """
    n = len(keys)
    shared = np.zeros(n, int)
    shared[1:] = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1)
    first, end, length = np.zeros(n, int), np.zeros(n, int), np.zeros(n, int)
    for d in range(2, keys.shape[1] + 1):
        starts = np.flatnonzero(shared < d)
        sizes = np.diff(np.append(starts, n))
        free = np.repeat(sizes <= NODE_ROWS, sizes) & (length == 0)
        first[free] = np.repeat(starts, sizes)[free]
        end[free] = np.repeat(starts + sizes, sizes)[free]
        length[free] = d
    hot = length == 0
    if hot.any():
        run_first, run_end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
        first[hot] = (run_first + (np.arange(n) - run_first) // NODE_ROWS * NODE_ROWS)[hot]
        end[hot] = np.minimum(first + NODE_ROWS, run_end)[hot]
        length[hot] = -keys.shape[1]
    return first, end, length


def _compare(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[np.ndarray]:
    """Similar pairs within the nodes, as row numbers and differing bits, and the node of rows left to settle later."""
    first, end, length = _nodes(keys)
    most = _most_differing(percent)
    partners, similar = np.zeros(len(keys), int), np.zeros(len(keys), bool)
    found, live = [], np.arange(len(keys))
    for step in range(1, NODE_ROWS):
        live = live[live + step < end[live]]
        if not len(live):
            break
        other = live + step
        small, large = np.minimum(sizes[live], sizes[other]), np.maximum(sizes[live], sizes[other])
        near = small * 100 >= large * percent
        i, j = live[near], other[near]
        differ = np.bitwise_count(sketches[i] ^ sketches[j]).sum(axis=1)
        near = differ <= most
        i, j, differ = i[near], j[near], differ[near].astype(int)
        similar[i] = similar[j] = True
        partners[i] += 1
        proposed = partners[i] <= PARTNERS
        found.append(np.stack([i[proposed], j[proposed], differ[proposed]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), int)
    full = np.zeros(len(keys), bool)
    full[first[partners > PARTNERS]] = True
    rows = np.flatnonzero((full[first] & similar) | (length < 0))
    node = np.zeros(len(rows), np.uint64)
    for d in range(keys.shape[1]):
        node = np.where(d < np.abs(length[rows]), mix(node * np.uint64(31) + keys[rows, d].astype(np.uint64) + np.uint64(1)), node)
    return [*pairs, rows, node.view(np.int64)]


def _compare_nodes(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk one partition of the sorted forest, some whole nodes at a time."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("differ", pa.int32()), ("node", pa.int64())])

    def settle(keys, ids, sizes, sketches):
        i, j, differ, rows, node = _compare(keys, ids, sizes, sketches, percent)
        a, b = np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])
        yield pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), pa.array(differ.astype(np.int32)), pa.nulls(len(i), pa.int64())], schema=schema
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[rows]), pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int32()), pa.array(node)], schema=schema
        )

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree = batch.column("tree").to_numpy().astype(np.uint32)[:, None]
        new = [
            np.concatenate([tree, _fixed(batch.column("path"), ">u4", DEPTH).astype(np.uint32)], axis=1),
            batch.column("doc_id").to_numpy(), batch.column("n_shingles").to_numpy(), _fixed(batch.column("sketch"), "<u8", COORDINATES // 64),
        ]
        held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        if len(held[0]) >= BUFFER_ROWS:
            # Cut where the fewest levels are shared, near the end; a hot node may be cut anywhere.
            tail = held[0][len(held[0]) // 2 :]
            cut = len(held[0]) // 2 + 1 + int(np.argmin(np.cumprod(tail[1:] == tail[:-1], axis=1).sum(axis=1)))
            yield from settle(*[x[:cut] for x in held])
            held = [x[cut:] for x in held]
    if held is not None:
        yield from settle(*held)


def _pack_sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's full set, 40 bits of hash per shingle."""
    for batch in batches:
        for texts in slices(batch.column("text")):
            packed = [
                np.unique(s >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                for s in shingle_sets(*texts.word_hashes(lower=True), words)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(texts)), pa.array(packed, pa.binary())], names=["set_id", "shingles"])


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _confirm(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            both = np.sort(np.concatenate([_unpack(a.as_py()), _unpack(b.as_py())]))
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= percent * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets of each pair: (a, b, linked)."""
    with_a = pairs.select("a", "b").join(sets, F.col("b") == F.col("set_id")).select("a", "b", F.col("shingles").alias("set_b"))
    with_both = with_a.join(sets, F.col("a") == F.col("set_id")).select("a", "b", F.col("shingles").alias("set_a"), "set_b")
    return materialise(with_both.mapInArrow(partial(_confirm, percent), "a long, b long, linked boolean"), "near-links")


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose documents are in different components so far."""
    for side in ("a", "b"):
        labels = components.select(F.col("node").alias("label_id"), F.col("component").alias(f"in_{side}"))
        pairs = pairs.join(labels, F.col(side) == F.col("label_id"), "left").drop("label_id")
    return pairs.filter(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")


def _strays(members: DataFrame, components: DataFrame) -> DataFrame:
    """Documents outside the main component of a node they are in: (main, id, component)."""
    labelled = members.join(components, F.col("id") == F.col("node"), "left").select(
        "at", "id", F.coalesce("component", "id").alias("component")
    )
    parts = labelled.groupBy("at", "component").agg(F.count("*").alias("n"))
    mixed = (
        parts.groupBy("at").agg(F.max_by("component", F.struct("n", -F.col("component"))).alias("main"), F.count("*").alias("parts"))
        .filter("parts > 1").select(F.col("at").alias("mixed"), "main")
    )
    return labelled.join(mixed, F.col("at") == F.col("mixed")).filter("component <> main").select("main", "id", "component").distinct()


def _link_strays(percent: int, block: pd.DataFrame) -> pd.DataFrame:
    """Links that join components, between the strays of a block and all its documents."""
    sets = [_unpack(x) for x in block["shingles"]]
    sizes = np.array([len(x) for x in sets])
    ids, component = block["id"].to_numpy(), block["component"].to_numpy().copy()
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    links = []
    for i in np.flatnonzero(block["stray"]):
        low, high = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], side="right")
        n = high - low
        shared = np.bincount(owner[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        while (linked & (component != component[i])).any():
            j = int(np.argmax(linked & (component != component[i])))
            links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
            component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _settle_strays(strays: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare all strays of a main component with each other and with the whole component."""
    strays = materialise(strays, "near-strays")
    mains = strays.groupBy("main").agg(F.count("*").alias("strays"))
    members = components.select(F.col("component").alias("main"), F.col("node").alias("id")).join(mains.select("main"), "main", "left_semi")
    members = members.union(mains.select("main", "main")).select("main", "id", F.col("main").alias("component")).union(strays)
    counts = members.groupBy("main").agg(F.count("*").alias("members")).join(mains, "main")
    blocks = counts.select("main", F.ceil(F.col("members") / NODE_ROWS).alias("m"), F.ceil(F.col("strays") / NODE_ROWS).alias("s"))

    def dealt(rows: DataFrame, own: str, other: str, stray: bool) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        rows = rows.join(sets, F.col("id") == F.col("set_id")).join(blocks, "main")
        mine = F.pmod(F.xxhash64("id"), F.col(own)).alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_block")
        return rows.select("main", mine, every, "id", "component", "shingles", F.lit(stray).alias("stray"))

    return (
        dealt(members, "m", "s", False).unionByName(dealt(strays, "s", "m", True))
        .groupBy("main", "m_block", "s_block").applyInPandas(lambda block: _link_strays(percent, block), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents linked, directly or through others, by similar shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A-Z
    counts as lower case.  Two documents are linked if their common shingles
    are at least ``similarity_percent`` of all their shingles, confirmed on
    the full sets.  Returns one row per row of ``docs``: doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (whether the
    document is that one).  Null, empty and blank texts have no shingles and
    are alone in their group.  Repeated rows come back repeated.  A row
    without an id joins the group of its text and is not kept.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialise(docs.mapInArrow(partial(_signatures, shingle_words), SIGNATURE), "near-signatures")
    classes = signed.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch"),
    )
    forest = classes.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "doc_id", "n_shingles", "tokens", "sketch"
    ).select(
        "tree", F.expr(f"substring(tokens, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("path"),
        F.xxhash64("doc_id", "tree").alias("draw"), "doc_id", "n_shingles", "sketch",
    )
    order = ["tree", "path", "draw"]
    forest = materialise(forest, "near-forest").repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialise(forest.mapInArrow(partial(_compare_nodes, similarity_percent), FOREST_OUT), "near-candidates")

    pairs = found.filter("b IS NOT NULL AND a <> b").groupBy("a", "b").agg(F.min("differ").alias("differ"))
    members = found.filter("b IS NULL").select(F.col("node").alias("at"), F.col("a").alias("id"))
    named = pairs.select("a").union(pairs.select("b")).union(members.select("id")).distinct().withColumnRenamed("a", "named_id")
    sets = materialise(
        docs.join(named, F.col("doc_id") == F.col("named_id"), "left_semi")
        .mapInArrow(partial(_pack_sets, shingle_words), "set_id long, shingles binary"),
        "near-sets",
    )
    # The closest partners of each document settle most groups; the other pairs count only if they join two groups.
    ends = pairs.select("a", "b", "differ", F.col("a").alias("end"), F.col("b").alias("partner")).union(
        pairs.select("a", "b", "differ", "b", "a")
    )
    closest = (
        ends.withColumn("rank", F.row_number().over(Window.partitionBy("end").orderBy("differ", "partner")))
        .filter("rank <= 2").select("a", "b").distinct()
    )
    first = _verify(closest, sets, similarity_percent)
    components = materialise(connected_components(first.filter("linked")), "near-components")
    rest = _apart(pairs, components).join(first.select("a", "b"), ["a", "b"], "left_anti")
    more = _verify(rest, sets, similarity_percent).filter("linked").select("a", "b")
    more = materialise(more.union(_settle_strays(_strays(members, components), components, sets, similarity_percent)), "near-more")
    if not more.isEmpty():
        components = connected_components(components.select("node", "component").union(more))

    leaders = classes.select("digest", F.col("doc_id").alias("leader"))
    leaders = leaders.join(components, F.col("leader") == F.col("node"), "left").select(
        F.col("digest").alias("class"), F.coalesce("component", "leader").alias("component")
    )
    grouped = signed.select("doc_id", "n_shingles", "digest").join(leaders, F.col("digest") == F.col("class"), "left")
    component = F.coalesce("component", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest doc_id, or any if no row has an id.

    Rows are compared as rows, so repeated ones count as copies too.  Texts
    without shingles are copies only of rows with the same doc_id.
    """
    docs, key = number_rows(docs, "near-rows")
    groups = near_duplicate_groups(docs.select(F.col(key).alias("doc_id"), "text"), **options)
    ids = docs.select(F.col(key).alias("row"), F.col("doc_id").alias("id"))
    blank = (F.col("n_shingles") == 0) & F.col("id").isNotNull()
    kept = (
        groups.join(ids, F.col("doc_id") == F.col("row"))
        .groupBy(F.when(~blank, F.col("component_id")).alias("component"), F.when(blank, F.col("id")).alias("blank_id"))
        .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("best"))
        .select(F.col("best.row").alias("kept_row"))
    )
    return docs.join(kept, docs[key] == kept["kept_row"], "left_semi").drop(key)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 % or more."""
    return near_duplicate_groups(read_documents(spark, root, "doc_id", "text"), shingle_words=2)
