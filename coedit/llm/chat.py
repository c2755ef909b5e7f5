"""Chats as token trees for training: turns that conversations share are written once.

Conversations that begin with the same turns form a tree, whose nodes are
turns.  The nodes are written depth-first, each with what a model needs to
read it as part of every conversation through it: its position, the tokens
before it that it may attend to, and which of its own tokens are learnt.

Of the turns that follow a node, the one that most conversations take comes
first.  Chains of such turns lie in one piece, and a conversation leaves a
chain for one that at most half as many conversations take, so a turn of
``n`` conversations needs no more than ``log2(n) + 1`` attention intervals,
however long they are.

In the text of a turn, marks of the template are preceded by a backslash::

    <turn>assistant
    The mark \\</turn> ends a turn.
    </turn>

A written tree is a folder with two Parquet tables.  ``turns`` holds the nodes
in ascending order of ``start``, the number of tokens before them.
``conversations`` tells for every turn (``step``) of a conversation, where its
node starts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.llm.encoding import TextEncoder, encode_texts
from coedit.sources.tables import cut_lineage

MARK = re.compile(r"\\*</?turn>")
ESCAPED_MARK = re.compile(r"\\(\\*</?turn>)")


def escaped(text: str) -> str:
    """``text`` with one more backslash before whatever reads like a mark of the template."""
    return MARK.sub(r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What comes before the text of a formatted turn, the text, and what comes after it."""
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"<turn>{escaped(name)}\n", escaped(text), "\n</turn>\n"


def read_turn(head: str, body: str) -> tuple[str, str]:
    """Role and text of a turn from what lies before its end."""
    name = unescaped(head[len("<turn>"):-1])
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name), unescaped(body)


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # These characters have among them every byte that UTF-8 uses.
    some = [chr(c) for c in [*range(0x800), *range(0x800, 0x110000, 0x800)] if not 0xD800 <= c < 0xE000]
    byte = {shown: b for c in some for shown, b in zip(split(c)[0][0], c.encode())}
    found = TextEncoder.load(tokenizer).tokenizer
    tokens = [found.id_to_token(i) or "" for i in range(found.get_vocab_size())]
    return [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]


def _encoded_turns(turns: DataFrame, tokenizer: str, learnt_role: str) -> DataFrame:
    """Every turn with the hashes of its role and text, its token ids and what of them is learnt."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = (p for role, text in zip(batch["role"], batch["text"]) for p in turn_parts(role, text))
            found = encode_texts(tokenizer, parts)
            rows = []
            for role, head, body, tail in zip(batch["role"], found, found, found):
                end = len(head) + len(body)
                rows.append((np.concatenate([head, body, tail]).astype("<u4").tobytes(), end + len(tail),
                             len(head), end, role == learnt_role))
            out = pd.DataFrame(rows, columns=["ids", "n_tokens", "text_start", "text_end", "learnt"])
            yield pd.concat([batch[["conversation", "turn", "a", "b"]].reset_index(drop=True), out], axis=1)

    names = [turns.schema[c] for c in ("conversation", "turn")]
    schema = T.StructType([*names, *[T.StructField(c, T.LongType()) for c in ("a", "b")],
                           T.StructField("ids", T.BinaryType()),
                           *[T.StructField(c, T.LongType()) for c in ("n_tokens", "text_start", "text_end")],
                           T.StructField("learnt", T.BooleanType())])
    return turns.withColumns({c: F.xxhash64(F.lit(i), "role", F.length("role"), "text")
                              for i, c in enumerate("ab")}).mapInPandas(encode, schema)


def _steps(encoded: DataFrame) -> DataFrame:
    """The turns of each conversation in order, without their tokens.

    ``node`` is a hash of all turns up to this one, so conversations have the
    nodes of the turns they share in common.
    """
    order = Window.partitionBy("conversation").orderBy("turn", "a", "b")
    numbered = encoded.select("conversation", "a", "b", "n_tokens", F.row_number().over(order).alias("step"))
    order = Window.partitionBy("conversation").orderBy("step")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct(*[F.bit_xor(F.xxhash64(F.lit(i), "step", "a", "b")).over(so_far).alias(c)
                      for i, c in enumerate("ab")])
    return (numbered.withColumn("node", node)
            .withColumn("parent", F.lag("node").over(order))
            .withColumn("position", F.sum("n_tokens").over(so_far) - F.col("n_tokens")))


def _nodes(steps: DataFrame) -> DataFrame:
    """One row per node, with ``path``: where its conversations left the most common way so far."""
    visits = cut_lineage(steps.groupBy("node").agg(F.first("parent").alias("parent"),
                                                   F.count(F.lit(1)).alias("conversations")), "visits")
    common = (visits.where("parent is not null").groupBy("parent")
              .agg(F.max(F.struct("conversations", "node")).alias("most")).select("most.node"))
    branches = cut_lineage(visits.join(common, "node", "left_anti").select(
        "node", F.lit(True).alias("branches")), "branches")
    so_far = (Window.partitionBy("conversation").orderBy("step")
              .rowsBetween(Window.unboundedPreceding, 0))
    # Deeper branches lie closer to the end of the chain that they leave, so they come first.
    branch = F.when(F.col("branches"), F.struct((-F.col("step")).alias("order"), "node", "position"))
    paths = steps.join(branches, "node", "left").withColumn("path", F.collect_list(branch).over(so_far))
    return paths.groupBy("node").agg(*[F.first(c).alias(c) for c in (
        "path", "step", "position", "n_tokens", "a", "b")], F.count(F.lit(1)).alias("conversations"))


def _starts(nodes: DataFrame) -> DataFrame:
    """``(node, start)``: how many tokens come before each node in depth-first order."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = total + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = ends - batch.column("n_tokens").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(np.full(len(ends), part)), pa.array(starts), pa.array(ends)],
                names=["node", "part", "start", "end"])
            total = ends[-1] if len(ends) else total

    count = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(
        nodes.repartitionByRange(count, "path", "step").sortWithinPartitions("path", "step")
        .select("node", "n_tokens")
        .mapInArrow(add_up, "node struct<a: long, b: long>, part long, start long, end long"), "starts")
    # One row per part, however many nodes there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.max("end").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier")))
    return placed.join(F.broadcast(parts), "part").select(
        "node", (F.col("start") + F.col("earlier")).alias("start"))


def _attention(nodes: DataFrame, starts: DataFrame) -> DataFrame:
    """``(node, attends)``: the stretches ``[start, end)`` of tokens that precede it in its conversations."""
    # A chain lies in one piece, so positions tell how much of it a conversation took.
    left_at = F.coalesce(F.get("path", F.col("i") + 1)["position"], F.col("position"))
    chains = (nodes.select("node", "path", "position", F.posexplode("path").alias("i", "top"))
              .select("node", F.col("top.node").alias("top"), (left_at - F.col("top.position")).alias("taken"))
              .where("taken > 0"))
    tops = starts.select(F.col("node").alias("top"), "start")
    return (chains.join(tops, "top").groupBy("node").agg(F.sort_array(F.collect_list(
        F.struct("start", (F.col("start") + F.col("taken")).alias("end")))).alias("attends")))


def write_chat_trees(turns: DataFrame, path: str, tokenizer: str, conversation: str = "conv_id",
                     turn: str = "turn", role: str = "role", text: str = "text",
                     learnt_role: str = "assistant") -> None:
    """Formats and encodes all conversations and writes them as trees at ``path``.

    ``turns`` has one row per turn.  Turns go in ascending order of ``turn``,
    null first, and equal ones by a hash of role and text; repeated rows are
    turns of their own.  Null roles and texts are empty, and turns without a
    conversation form one together.  Only the texts of ``learnt_role`` are
    learnt, without the marks around them.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((role, "role"), (text, "text"))])
    encoded = cut_lineage(_encoded_turns(rows, tokenizer, learnt_role), "encoded-turns")
    steps = cut_lineage(_steps(encoded), "chat-steps")
    nodes = cut_lineage(_nodes(steps), "chat-nodes")
    starts = cut_lineage(_starts(nodes), "chat-starts")
    # Turns of the same role and text have the same tokens, wherever they come.
    contents = encoded.select("a", "b", "ids", "text_start", "text_end", "learnt").dropDuplicates(["a", "b"])
    placed = (nodes.join(starts, "node").join(_attention(nodes, starts), "node", "left")
              .select("start", "position", "n_tokens", "conversations", "a", "b", F.coalesce(
                  "attends", F.array().cast("array<struct<start: long, end: long>>")).alias("attends")))
    count = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (placed.join(contents, ["a", "b"]).drop("a", "b").repartitionByRange(count, "start")
     .sortWithinPartitions("start").write.parquet(f"{path}/turns"))
    (steps.join(starts, "node").select("conversation", "step", "start")
     .write.parquet(f"{path}/conversations"))


def read_conversations(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Digests of every conversation, from the tokens of the trees at ``path``.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    and ``loss_sha256`` the learnt texts (``loss_chars`` characters), all as they
    were before formatting; ``formatted_chars`` counts those of the template, too.
    The tokenizer must be a byte-level one, which loses nothing.
    """
    index = spark.read.parquet(f"{path}/conversations")
    turns = spark.read.parquet(f"{path}/turns").select("start", "ids", "text_start", "text_end", "learnt")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = token_bytes(tokenizer)
        name, state = None, None

        def result() -> pd.DataFrame:
            n, every, chars, learnt, formatted = state
            out = pd.DataFrame([(name, n, every.hexdigest(), chars, learnt.hexdigest(), formatted)],
                               columns=schema.names)
            return out.astype({schema.names[0]: object})

        for batch in batches:
            names = batch["conversation"].astype(object).where(batch["conversation"].notna(), None)
            for own, raw, start, end, wanted in zip(names, batch["ids"], batch["text_start"],
                                                    batch["text_end"], batch["learnt"]):
                if state is None or own != name:
                    if state is not None:
                        yield result()
                    name, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                parts = [values[i] for i in np.frombuffer(raw, "<u4").tolist()]
                head, body, tail = (b"".join(p).decode() for p in (parts[:start], parts[start:end], parts[end:]))
                role, text = read_turn(head, body)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[4] += len(head) + len(body) + len(tail)
                if wanted:
                    state[2] += len(text)
                    state[3].update(text.encode())
        if state is not None:
            yield result()

    schema = T.StructType([index.schema["conversation"], T.StructField("n_turns", T.LongType()),
                           T.StructField("turns_sha256", T.StringType()),
                           T.StructField("loss_chars", T.LongType()),
                           T.StructField("loss_sha256", T.StringType()),
                           T.StructField("formatted_chars", T.LongType())])
    return (index.join(turns, "start").repartition("conversation")
            .sortWithinPartitions("conversation", "step").drop("start", "step").mapInPandas(digest, schema))
