"""Conversations as training windows of bounded length, and back.

Turns are laid end to end by running sums of their tokens. Windows take whole
turns: those that lie inside one stretch of the running sum share a window, a
turn across a border gets its own. Each window starts with the conversation's
system turn and the last few turns before it, up to a number of tokens. Only
assistant texts that are new in a window count for the loss, so each is learned
once.

Every turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Control strings inside texts get a backslash after their first
character, which reading takes out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.operators.iteration import materialize

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|newline|>"
#: What follows the first character of the control strings of common chat templates.
_CONTROL = r"(?=\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
_PLAIN = re.compile(r"([<\[]\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _CONTROL)
#: Tokens that the template adds to a turn.
TURN_TOKENS = 6
_GROUP = 64
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends."""
    head = START + escape(role).replace("\n", BREAK) + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` of each turn in a formatted text."""
    turns = []
    for part in text.split(END)[:-1]:
        role, _, body = part.removeprefix(START).partition("\n")
        turns.append((unescape(role.replace(BREAK, "\n")), unescape(body)))
    return turns


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("turns", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _count_tokens(ranks_file: str | None):
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        return pa.array([len(encoding.encode_ordinary(t.as_py())) for t in texts], pa.int64())

    return count(F.col("text"))


def _lay_out(turns: DataFrame) -> DataFrame:
    """Add each turn's ``place`` in its conversation and the tokens ``begin`` and ``end`` of the running sum.

    Sums are taken in groups of neighbouring turns first, so that a very long
    conversation spreads over many tasks.
    """
    order = ("turn", "role", "text")
    group = Window.partitionBy("conv_id", "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = turns.withColumn("_group", F.coalesce(F.floor(F.col("turn") / _GROUP), F.lit(-(1 << 60)))).select(
        "*", F.sum("tokens").over(group).alias("_sum"), F.count("*").over(group).alias("_count")
    )
    before = Window.partitionBy("_conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        turns.groupBy(F.col("conv_id").alias("_conv"), F.coalesce(F.floor(F.col("turn") / _GROUP), F.lit(-(1 << 60))).alias("_part"))
        .agg(F.sum("tokens").alias("_tokens"), F.count("*").alias("_turns"))
        .select(
            "_conv", "_part",
            F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_tokens"),
            F.coalesce(F.sum("_turns").over(before), F.lit(0)).alias("_turns"),
        )
    )
    end = F.col("_tokens") + F.col("_sum")
    return inner.join(sums, inner.conv_id.eqNullSafe(F.col("_conv")) & (F.col("_group") == F.col("_part"))).select(
        "conv_id", "role", "text", (F.col("_turns") + F.col("_count") - 1).alias("place"), (end - F.col("tokens")).alias("begin"), end.alias("end")
    )


def _format(windows: pa.Array) -> pa.Array:
    """Each window's turns as one text, with the spans that count for the loss and where new turns begin."""
    out = []
    for turns in windows.to_pylist():
        text, length, loss, new_from = [], 0, [], None
        for turn in turns:
            written, begin, end = write_turn(turn["role"], turn["text"])
            if turn["new"]:
                new_from = length if new_from is None else new_from
                if turn["role"] == "assistant":
                    loss.append({"begin": length + begin, "end": length + end})
            text.append(written)
            length += len(written)
        out.append({"text": "".join(text), "loss": loss, "new_from": new_from})
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    return pa.array(out, pa.struct([("text", pa.string()), ("loss", span), ("new_from", pa.int64())]))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, ranks_file: str | None = None) -> DataFrame:
    """Training windows of all conversations in ``turns(conv_id, turn, role, text)``.

    Returns ``(conv_id, window, text, loss, new_from)``: ``loss`` lists the
    character spans that count for the loss, and turns from character
    ``new_from`` on are new; those before repeat earlier ones. A window has at
    most ``budget`` tokens unless a single turn, with the system turn, needs
    more; no turn is ever cut. Turns go by ``turn``, then role and text; null
    roles and texts are empty. Rows with a null ``conv_id`` form one conversation.
    """
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    laid = materialize(_lay_out(filled.withColumn("tokens", _count_tokens(ranks_file) + TURN_TOKENS)))
    opens = (F.col("place") == 0) & (F.col("role") == "system")
    system = laid.where(opens).select(F.col("conv_id").alias("_conv"), F.col("text").alias("_system"), F.col("end").alias("_taken"))
    width = F.greatest(F.lit(budget - history) - F.coalesce("_taken", F.lit(0)), F.lit(1))
    stretch = F.floor(F.col("begin") / width)
    own = laid.join(system, laid.conv_id.eqNullSafe(F.col("_conv")), "left").withColumn(
        "window", stretch * 2 + (F.floor((F.col("end") - 1) / width) > stretch).cast("int")
    )
    starts = own.groupBy("conv_id", "window").agg(F.min("begin").alias("start"), F.first("_system").alias("_system")).where("start > 0")
    new = own.select("conv_id", "window", F.lit(True).alias("new"), "place", "role", "text")
    again = starts.where("_system is not null").select(
        "conv_id", "window", F.lit(False), F.lit(0).cast("bigint"), F.lit("system"), "_system"
    )
    # A turn is history of the windows that start within ``history`` tokens of its begin.
    reach = max(history, 1)
    near = starts.select(F.col("conv_id").alias("_conv"), "window", "start", F.floor(F.col("start") / reach).alias("_near"))
    recent = laid.where(~opens & (F.col("end") - F.col("begin") <= reach)).withColumn(
        "_at", F.explode(F.sequence(F.floor(F.col("end") / reach), F.floor(F.col("begin") / reach) + 1))
    )
    before = recent.join(near, recent.conv_id.eqNullSafe(F.col("_conv")) & (F.col("_at") == F.col("_near"))).where(
        (F.col("start") >= F.col("end")) & (F.col("start") <= F.col("begin") + reach)
    )
    members = new.union(again).union(before.select("conv_id", "window", F.lit(False), "place", "role", "text"))
    windows = members.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("new", "place", "role", "text"))).alias("turns")
    )
    written = F.arrow_udf(_format, "struct<text: string, loss: array<struct<begin: bigint, end: bigint>>, new_from: bigint>")
    return windows.select("conv_id", "window", written("turns").alias("_out")).select("conv_id", "window", "_out.*")


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows hold of each conversation, read from their text alone.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``: a digest of every turn once (role, line break, text, line
    break), and the length and digest of all text that counts for the loss.
    Windows stream through in order, so a long conversation needs no more memory.
    """

    def read(batches):
        current, state = None, None

        def row():
            conv, turns, loss, *numbers = state
            return {
                "conv_id": conv, "n_turns": numbers[0], "turns_sha256": turns.hexdigest(),
                "loss_chars": numbers[1], "loss_sha256": loss.hexdigest(), "formatted_chars": numbers[2],
            }

        for batch in batches:
            done = []
            for window in batch.to_pylist():
                if state is None or window["conv_id"] != current:
                    done += [row()] if state else []
                    current = window["conv_id"]
                    state = [current, hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                text = window["text"]
                for role, body in read_turns(text[window["new_from"] :]):
                    state[1].update(f"{role}\n{body}\n".encode())
                    state[3] += 1
                for span in window["loss"]:
                    learned = unescape(text[span["begin"] : span["end"]])
                    state[2].update(learned.encode())
                    state[4] += len(learned)
                state[5] += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([row()], schema)

    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(list(kinds.items()))
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
