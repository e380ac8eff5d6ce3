"""Chat transcripts as token sequences with a loss mask.

A turn is formatted as ``<|turn|>role<|says|>text<|end|>``. Role and text are
encoded apart, and the three markers are ids of their own above the vocabulary,
put between the encoded segments: no text can produce them. Control strings that
occur in a role or text are escaped as well (a backslash after their first
character), so the rendered transcript stays unambiguous too, and reading it
back restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.bpe import codec_for, read_vocabulary

MARKERS = ("<|turn|>", "<|says|>", "<|end|>")
# Strings that this or other common chat templates and vocabularies treat as control tokens.
CONTROLS = (*MARKERS, "<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]",
            "<<SYS>>", "<</SYS>>")
_ANY = "|".join(re.escape(c[0]) + r"(?P<b%d>\\*)" % k + re.escape(c[1:]) for k, c in enumerate(CONTROLS))
_RAW = re.compile(_ANY)
_ESCAPED = re.compile(re.sub(r"\\\\\*\)", r"\\\\+)", _ANY))

FORMATTED = "conv_id bigint, turn bigint, start bigint, tokens array<int>, in_loss array<boolean>"


def escape(text: str) -> str:
    """Puts one more backslash into every control string, escaped already or not."""
    return _RAW.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turns(turns: DataFrame, vocabulary_path: str, learn_from: str = "assistant") -> DataFrame:
    """Token sequences of conversations, one row per turn and in order within a partition.

    ``turns`` has conv_id, turn, role and text; rows of one conversation are ordered by
    turn, then role and text (nulls first); null roles and texts count as empty, and rows
    with a null conv_id form one conversation. Returns ``conv_id``, ``turn``, ``start``
    (tokens of the conversation before this turn), ``tokens`` and ``in_loss`` (true for
    the text of ``learn_from`` turns, not for markers). A conversation's sequence is its
    rows end to end. Rows pass as a sorted stream, so a conversation of any length needs
    little memory.
    """
    source = turns.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(source.value)
        opens, says, ends = range(len(codec.bytes_of), len(codec.bytes_of) + 3)
        current, start = object(), 0
        for batch in batches:
            conversations, roles = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            segments = codec.encode(escape(part or "") for role, text in zip(roles, batch.column(3).to_pylist())
                                    for part in (role, text))
            starts, tokens, edges = [], [], []
            for conversation, role in zip(conversations, roles):
                if conversation != current:
                    current, start = conversation, 0
                name, text = next(segments), next(segments)
                turn = np.concatenate([[opens], name, [says], text, [ends]]).astype(np.int32)
                edge = np.zeros(len(turn), np.int8)  # +1 where the loss begins, -1 where it ends
                if role == learn_from and len(text):
                    edge[len(name) + 2], edge[-1] = 1, -1
                starts.append(start)
                tokens.append(turn)
                edges.append(edge)
                start += len(turn)
            if tokens:
                offsets = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                mask = np.cumsum(np.concatenate(edges), dtype=np.int8).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(starts, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(tokens))),
                     pa.ListArray.from_arrays(offsets, pa.array(mask))],
                    ["conv_id", "turn", "start", "tokens", "in_loss"])

    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


def read_turns(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """The turns of ``format_turns`` read back from their tokens, in the same order:
    conv_id, turn, role, text, ``loss`` (the text under the loss mask) and
    ``formatted_chars`` (characters of the rendered turn, markers and escapes included)."""
    source = formatted.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(source.value)
        says = len(codec.bytes_of) + 1
        for batch in batches:
            roles, texts, losses, sizes = [], [], [], []
            for tokens, mask in zip(batch.column(3), batch.column(4)):
                tokens, mask = np.asarray(tokens.values), np.asarray(mask.values)
                middle = int(np.flatnonzero(tokens == says)[0])
                role, text = codec.decode(tokens[1:middle].tolist()), codec.decode(tokens[middle + 1:-1].tolist())
                sizes.append(sum(map(len, MARKERS)) + len(role) + len(text))
                roles.append(unescape(role))
                texts.append(unescape(text))
                losses.append(unescape(codec.decode(tokens[mask].tolist())) if mask.any() else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.string()) for x in (roles, texts, losses)),
                 pa.array(sizes, pa.int64())], ["conv_id", "turn", "role", "text", "loss", "formatted_chars"])

    return formatted.mapInArrow(
        run, "conv_id bigint, turn bigint, role string, text string, loss string, formatted_chars bigint")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``read_turns``: n_turns, turns_sha256 (of
    role, newline, text, newline for each turn), loss_chars, loss_sha256 and formatted_chars.
    Rows must stand in order, with a conversation within one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, own, done = None, None, []

        def close() -> None:
            if own:
                done.append((current, own[0], own[1].hexdigest(), own[2], own[3].hexdigest(), own[4]))

        for batch in batches:
            for conversation, _, role, text, loss, size in zip(*(c.to_pylist() for c in batch.columns)):
                if own is None or conversation != current:
                    close()
                    current, own = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                own[0] += 1
                own[1].update(f"{role}\n{text}\n".encode())
                own[2] += len(loss)
                own[3].update(loss.encode())
                own[4] += size
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kinds[k]) for k in range(6)], names)
            done = []
        close()
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kinds[k]) for k in range(6)], names)

    return turns.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                 "loss_sha256 string, formatted_chars bigint")
