"""Chat formatting in prefix trees.

Conversations that begin with the same turns are merged into a tree.  Its
tokens are laid out depth-first, shared turns once.  Every token has the
position it has in its own conversation, and every turn lists the stretches of
the sequence that its tokens may attend to: its ancestors, and itself up to
the token.  Training on the tree then equals training on each conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.stages import bound_batches, materialise
from martlake.llm.tokenizers import encoding, read_ranks

# A turn is <|role|>, a line break, the text, <|end|> and a line break.
END = "<|end|>\n"
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
# Control strings in roles and texts get a backslash after their first character:
# this template's marks, and <s> </s> [INST] [/INST] of other common ones.
CONTROL = re.compile(r"<(?=\\*(?:\||/?s>))|\|(?=\\*>)|\[(?=\\*/?INST\])")
ESCAPED = re.compile(r"<\\(?=\\*(?:\||/?s>))|\|\\(?=\\*>)|\[\\(?=\\*/?INST\])")

LEARNED_ROLE = "assistant"
# A tree is closed before it exceeds this many tokens; one conversation is never cut.
TREE_TOKENS = 1 << 14

SPAN = "struct<start: int, end: int>"
TREES = (
    f"tokens array<int>, positions array<int>, learned array<boolean>, "
    f"turns array<struct<start: int, end: int, attends: array<{SPAN}>>>, "
    f"conversations array<struct<conv_id: bigint, last_turn: int>>"
)
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TREE_SCHEMA = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("learned", pa.list_(pa.bool_())),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", pa.list_(SPAN_TYPE))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
])


def escape(text: str) -> str:
    """Break up control strings, so that none is left in the text."""
    return CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0], text)


class Tree:
    """Conversations that share at least their first turn, added in the order of their turns."""

    def __init__(self, ranks: bytes):
        self.encode = encoding(ranks).encode_ordinary
        self.tokens, self.positions, self.learned = [], [], []
        self.turns, self.conversations = [], []
        # The turns of the last conversation: role and text, number, end position, ancestors' stretches.
        self.path: list[tuple[tuple[str, str], int, int, list[dict]]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many of its first turns a conversation shares with the last one."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        del self.path[self.shared(turns) :]
        for role, text in turns[len(self.path) :]:
            head, body, tail = self.encode(f"<|{escape(role)}|>\n"), self.encode(escape(text)), self.encode(END)
            _, parent, position, before = self.path[-1] if self.path else (None, None, 0, [])
            if parent is not None:
                span = {"start": self.turns[parent]["start"], "end": self.turns[parent]["end"]}
                joined = before and before[-1]["end"] == span["start"]
                before = [*before[:-1], {"start": before[-1]["start"], "end": span["end"]}] if joined else [*before, span]
            start, n = len(self.tokens), len(head) + len(body) + len(tail)
            self.tokens += head + body + tail
            self.positions += range(position, position + n)
            self.learned += [False] * len(head) + [role == LEARNED_ROLE] * len(body) + [False] * len(tail)
            self.turns.append({"start": start, "end": start + n, "attends": before})
            self.path.append(((role, text), len(self.turns) - 1, position + n, before))
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        row = [self.tokens, self.positions, self.learned, self.turns, self.conversations]
        return pa.RecordBatch.from_arrays([pa.array([x], t.type) for x, t in zip(row, TREE_SCHEMA)], schema=TREE_SCHEMA)


def _grow(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = Tree(ranks)
    for batch in batches:
        for row in batch.to_pylist():
            turns = [(t["role"], t["text"]) for t in row["turns"]]
            if tree.conversations and (not tree.shared(turns) or len(tree.tokens) >= TREE_TOKENS):
                yield tree.batch()
                tree = Tree(ranks)
            tree.add(row["conv_id"], turns)
    if tree.conversations:
        yield tree.batch()


def format_conversations(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Format conversations into token trees.

    ``turns`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``;
    other columns are ignored.  Turns are taken in the order of ``turn`` (null
    first; equal numbers by role and text); repeated rows are turns of their
    own; a null role or text is empty; rows without a conv_id are one
    conversation.  Returns a row per tree: tokens, positions, learned (the
    text of assistant turns), turns (start and end in the sequence, and the
    stretches before it that it attends to) and conversations (with the number
    of their last turn).  Conversations are sorted by their turns over all
    tasks, so a first turn that very many share is spread over many trees.
    """
    bound_batches(turns.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    conversations = materialise(conversations.withColumn("path", path), "conversations")
    ordered = conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(partial(_grow, read_ranks(ranks_path)), TREES)


def _follow(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation as its last turn sees it."""
    said = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(said)), ("learned_texts", pa.list_(pa.string()))])
    decode = encoding(ranks).decode_bytes
    for batch in batches:
        for i in range(batch.num_rows):
            tokens, learned = (batch.column(x)[i].values.to_numpy(zero_copy_only=False) for x in ("tokens", "learned"))
            turns, rows = batch.column("turns")[i].as_py(), []
            text_of = {}
            for n, turn in enumerate(turns):
                own = slice(turn["start"], turn["end"])
                body = decode(tokens[own][learned[own]].tolist()).decode()
                text_of[turn["end"]] = (n, unescape(body) if learned[own].any() else None)
            ends = np.array([t["end"] for t in turns])
            for conversation in batch.column("conversations")[i].as_py():
                last = turns[conversation["last_turn"]]
                seen = [*last["attends"], {"start": last["start"], "end": last["end"]}]
                formatted = decode(np.concatenate([tokens[s["start"] : s["end"]] for s in seen]).tolist()).decode()
                inside = [e for s in seen for e in ends[(ends > s["start"]) & (ends <= s["end"])]]
                parsed = [{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(formatted)]
                rows.append((conversation["conv_id"], formatted, parsed, [text_of[e][1] for e in inside if text_of[e][1] is not None]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def read_conversations(trees: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Conversations decoded from token trees: conv_id, formatted, turns (role, text) and learned_texts."""
    return trees.mapInArrow(
        partial(_follow, read_ranks(ranks_path)),
        "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned_texts array<string>",
    )


def summarise_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and digest what the output holds of each."""
    read = read_conversations(materialise(format_conversations(turns), "chat-trees"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
