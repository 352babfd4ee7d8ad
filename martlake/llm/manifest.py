"""A hash tree over a dataset, and proofs that single rows belong to it.

Every row is a leaf.  The leaves of a source, in order of their ids, are hashed
together in runs until one digest stands for the source; the digests of the
sources are hashed on in the same way, until one stands for the dataset.  A row
is proved by climbing: its digest is hashed with its neighbours at each level,
and must end at the root that was published.

The tree is stored as rows that name their parent.  Each row reaches over
several levels, so that a climb takes few joins however large the dataset is.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.stages import materialise, read_documents

RUN = 3
# Levels that a row reaches over.  A climb takes one join for each so many levels.
LEVELS = 6
# A node above more leaves than this is stored once for every so many, so that no join key is hot.
LEAVES_PER_LANE = 6561

SIBLINGS = "array<struct<before: binary, after: binary>>"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value with its length in bytes before it, or ``-`` where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def hash_runs(digests: list[str], n: int, levels: int) -> tuple[str, list[list[tuple[bytes, bytes]]]]:
    """Hash a block of neighbouring digests to one.

    ``n`` is the number of digests in the whole tree at this level: a block
    that holds them all is hashed until one is left, others over ``levels``
    levels.  Returns the digest and, for each member, what stands before and
    after it in its run, level by level.
    """
    siblings: list[list[tuple[bytes, bytes]]] = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    for _ in range(levels):
        if n == 1:
            break
        for at, members in enumerate(below):
            first = at - at % RUN
            pair = bytes.fromhex("".join(digests[first:at])), bytes.fromhex("".join(digests[at + 1 : first + RUN]))
            for member in members:
                siblings[member].append(pair)
        starts = range(0, len(digests), RUN)
        digests = [hashlib.sha256("".join(digests[i : i + RUN]).encode()).hexdigest() for i in starts]
        below = [sum(below[i : i + RUN], []) for i in starts]
        n = -(-n // RUN)
    return digests[0], siblings


def number_within(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place`` (0, 1, ... within the group, by ``order``) and ``n`` (rows of the group).

    The rows are sorted over all tasks; only counts per group and task are
    added up across them, so a group may be of any size.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = materialise(ordered.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "ordered")
    parts = ordered.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    within = Window.partitionBy(group)
    offsets = parts.select(
        F.col(group).alias("of_group"), F.col("part").alias("of_part"), "first",
        (F.sum("size").over(within.orderBy("part")) - F.col("size")).alias("offset"), F.sum("size").over(within).alias("n"),
    )
    same = F.col(group).eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part"))
    return ordered.join(offsets, same).withColumn("place", F.col("row") - F.col("first") + F.col("offset")).drop("part", "row", "first", "offset", "of_group", "of_part")


def _lanes(leaves: Column) -> Column:
    return F.ceil(leaves / LEAVES_PER_LANE)


def fold_blocks(nodes: DataFrame, stage: int, top: str, levels: int) -> DataFrame:
    """Hash nodes in blocks; one row per block, its members with their siblings and parent.

    ``nodes`` have tree, place, n, digest, leaves and ``kept`` (a struct that
    members keep).  ``top`` is the name of the tree's last node, by a SQL
    expression.
    """
    hashed = F.udf(hash_runs, f"struct<digest: string, siblings: array<{SIBLINGS}>>", useArrow=True)
    size = RUN**levels
    block = F.floor(F.col("place") / size)
    blocks = nodes.groupBy("tree", "n", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "leaves", "kept"))).alias("members"), F.sum("leaves").alias("leaves")
    )
    parent = F.when(F.col("n") <= size, F.expr(top)).otherwise(F.concat_ws(":", F.lit(stage + 1), "block", "tree"))
    return blocks.withColumn("hashed", hashed("members.digest", "n", F.lit(levels))).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("n") / size).alias("n"), "hashed.digest", "leaves",
        parent.alias("parent"), _lanes(F.col("leaves")).alias("parent_lanes"),
        F.arrays_zip(F.col("members"), F.col("hashed.siblings").alias("siblings")).alias("members"),
    )


def _members(blocks: DataFrame) -> DataFrame:
    return blocks.select("parent", "parent_lanes", F.explode("members").alias("m")).select("m.members.*", "m.siblings", "parent", "parent_lanes")


def build_tree(nodes: DataFrame, top: str, levels: int) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Hash each tree to one node.  Returns the first members, the rows of the nodes above them, and the last nodes."""
    stage, first, upper, last = 0, None, [], []
    while True:
        blocks = materialise(fold_blocks(nodes, stage, top, levels), "manifest")
        if first is None:
            first = _members(blocks)
        else:
            upper.append(_members(blocks))
        last.append(blocks.filter("n = 1").select("tree", "digest", "leaves"))
        if blocks.filter("n > 1").isEmpty():
            return first, upper, reduce(DataFrame.unionByName, last)
        stage += 1
        name = F.concat_ws(":", F.lit(stage), "place", "tree")
        nodes = blocks.filter("n > 1").select("tree", "place", "n", "digest", "leaves", F.struct(name.alias("node")).alias("kept"))


SOURCE_NODE = "concat('source', coalesce(concat(':', tree), ''))"
FOLD = "aggregate({siblings}, {digest}, (d, s) -> sha2(concat(lower(hex(s.before)), d, lower(hex(s.after))), 256))"
FLAT = "aggregate({siblings}, X'', (b, s) -> concat(b, s.before, s.after))"
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT doc_id, leaf, place, CAST(NULL AS STRING) AS subroot, parent AS node, place % parent_lanes AS lane,
         {FOLD.format(siblings="siblings", digest="seen")} AS folded, {FLAT.format(siblings="siblings")} AS proof
  FROM {{leaves}}
  UNION ALL
  SELECT c.doc_id, c.leaf, c.place, coalesce(c.subroot, n.subroot), n.parent, c.place % n.parent_lanes,
         {FOLD.format(siblings="n.siblings", digest="c.folded")}, concat(c.proof, {FLAT.format(siblings="n.siblings")})
  FROM climb c JOIN {{nodes}} n ON c.node = n.node AND c.lane = n.lane
)
SELECT doc_id, leaf, subroot, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root FROM climb WHERE node IS NULL"""


def prove_rows(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the tree over all records and prove each one.

    ``records`` have doc_id and source, ``leaf`` (the digest that the tree is
    built on) and ``seen`` (the digest to prove, equal to ``leaf`` for an
    unchanged row); other columns are ignored.  Returns doc_id, leaf, subroot
    (of the source), root, proof_sha256 (digest of all siblings on the way up),
    folded_root and whether it equals the root.  Null ids come first in their
    source, the null source is a source of its own, and repeated rows are
    leaves of their own.  An empty table gives no rows.
    """
    spark = records.sparkSession
    # Sorting looks at its input twice; the texts are read and hashed once.
    digests = materialise(records.select("doc_id", "source", "leaf", "seen"), "digests")
    leaves = number_within(digests, "source", "doc_id", "leaf", "seen").select(
        F.col("source").alias("tree"), "place", "n", F.col("leaf").alias("digest"), F.lit(1).alias("leaves"), F.struct("doc_id", "seen").alias("kept")
    )
    leaves, upper, subroots = build_tree(leaves, SOURCE_NODE, levels)
    sources = number_within(subroots.select(F.lit(0).alias("all"), "tree", "digest", "leaves"), "all", "tree").select(
        F.lit("sources").alias("tree"), "place", "n", "digest", "leaves",
        F.struct(F.expr(SOURCE_NODE).alias("node"), F.col("digest").alias("subroot")).alias("kept"),
    )
    subroots, above, last = build_tree(sources, "CAST(NULL AS STRING)", levels)
    columns = ["node", "subroot", "siblings", "parent", "parent_lanes", "leaves"]
    sources = subroots.select("kept.*", "siblings", "parent", "parent_lanes", "leaves").select(columns)
    within = reduce(DataFrame.unionByName, upper) if upper else None
    nodes = [sources, *(rows.select("kept.node", F.lit(None).cast("string").alias("subroot"), *columns[2:]) for rows in above)]
    if within is not None:
        # The last step within a source takes the first one among the sources with it, which spares all rows a join.
        s = sources.select(F.struct(*columns).alias("s"))
        reach = within.select("kept.node", *columns[2:]).join(s, F.col("parent") == F.col("s.node"), "left")
        last_step = F.col("s").isNotNull()
        nodes.append(reach.select(
            "node", "s.subroot", F.when(last_step, F.concat("siblings", "s.siblings")).otherwise(F.col("siblings")).alias("siblings"),
            F.when(last_step, F.col("s.parent")).otherwise(F.col("parent")).alias("parent"),
            F.when(last_step, F.col("s.parent_lanes")).otherwise(F.col("parent_lanes")).alias("parent_lanes"), "leaves",
        ))
    nodes = reduce(DataFrame.unionByName, nodes)
    nodes = materialise(nodes.withColumn("lane", F.explode(F.sequence(F.lit(0), _lanes(F.col("leaves")) - 1))), "manifest-nodes")
    root = last.first()
    leaves = leaves.select("kept.*", F.col("digest").alias("leaf"), "place", "siblings", "parent", "parent_lanes")
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = materialise(spark.sql(CLIMB, leaves=leaves, nodes=nodes), "manifest-proofs")
    finally:
        spark.conf.set(ROW_LIMIT, before)
    digest = F.lit(root["digest"] if root else None).cast(T.StringType())
    return climbed.select("doc_id", "leaf", "subroot", digest.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == digest).alias("verified"))


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the tree over all of them, half of them after their line breaks were lost."""
    docs = read_documents(spark, root, *FIELDS)
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    seen = F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return prove_rows(docs.select("doc_id", "source", record_digest(*map(F.col, FIELDS)).alias("leaf"), record_digest(*map(F.col, FIELDS[:-1]), seen).alias("seen")))
