"""Conversations as token sequences for training, assembled turn by turn, with a mask over what to learn.

Texts and markers never meet before they are tokens: each text is encoded alone, and turn markers are reserved ids
beyond the vocabulary, so no text can forge a marker. For the readable form, control strings inside texts are
escaped reversibly. Where a turn lies in its conversation, and which of its tokens count for the loss, follows from prefix
sums over the segment lengths.

====================  ======================================
turn                  readable form
====================  ======================================
user                  ``[INST]`` text ``[/INST]``
assistant             ``<s>`` text ``</s>``
system                ``[SYS]`` text ``[/SYS]``
any other role        ``[ROLE]`` role ``[/ROLE]`` ``[INST]`` text ``[/INST]``
====================  ======================================
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CONTROL = ("[INST]", "[/INST]", "<s>", "</s>", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]")
MARKERS = {"user": (0, 1), "assistant": (2, 3), "system": (4, 5)}
ROLE_OPEN, ROLE_CLOSE = 6, 7
# A control string, or one with backslashes after its first character.
ESCAPABLE = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """The text with one more backslash after the first character of each (escaped) control string."""
    return ESCAPABLE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPABLE.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_turns(turns: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per turn, in the order of ``turn`` within ``conv_id`` (ties: by role, then text).

    ``position``: 0, 1, ... within the conversation. ``ids``: the turn's tokens, markers included, as little-endian 32-bit
    numbers. ``start``: tokens of the conversation before it. ``loss_start``, ``loss_end``: the tokens of an
    assistant's text, counted like ``start``; equal for other roles. Null texts and roles are empty. Repeated rows are turns of
    their own; rows with null ``conv_id`` form one conversation. Any number of turns takes the same memory.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = turns.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary.value)
        reserved = tokenizer.get_vocab_size()
        conversation, position, start = object(), 0, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, position, start = conv_id, 0, 0
                role = role or ""
                head = []
                if role not in MARKERS:
                    head = [reserved + ROLE_OPEN, *_encode(tokenizer, role), reserved + ROLE_CLOSE]
                opening, closing = MARKERS.get(role, MARKERS["user"])
                segments = [head, [reserved + opening], _encode(tokenizer, text or ""), [reserved + closing]]
                ends = start + np.cumsum([len(s) for s in segments])
                loss = (int(ends[1]), int(ends[2])) if role == "assistant" else (int(ends[1]), int(ends[1]))
                ids = np.array(sum(segments, []), "<u4").tobytes()
                rows.append((conv_id, position, ids, start, *loss))
                position, start = position + 1, int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3))]
                if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3)],
                ["conv_id", "position", "ids", "start", "loss_start", "loss_end"],
            )

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, position long, ids binary, start long, loss_start long, loss_end long"
    )


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(escape(text), add_special_tokens=False).ids


def read_turn(tokenizer: Tokenizer, ids: np.ndarray, loss: slice) -> tuple[str, str, str, str]:
    """Role, text, text under the loss mask, and the readable form of one formatted turn."""
    reserved = tokenizer.get_vocab_size()
    marks = np.flatnonzero(ids >= reserved)
    parts = [tokenizer.decode(p[p < reserved].tolist(), skip_special_tokens=False) for p in np.split(ids, marks)]
    readable = parts[0] + "".join(CONTROL[ids[m] - reserved] + p for m, p in zip(marks, parts[1:]))
    opening = int(ids[marks[-2]]) - reserved
    role = next(r for r, (first, _) in MARKERS.items() if first == opening)
    if len(marks) > 2:
        role = unescape(parts[1])
    learned = tokenizer.decode(ids[loss].tolist(), skip_special_tokens=False)
    return role, unescape(parts[-2]), unescape(learned), readable


def conversation_digests(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """What the output of ``format_turns`` says, read back from its tokens and masks; one row per conversation.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn in order; ``loss_chars`` and
    ``loss_sha256`` are over the texts under the mask, with nothing between; ``formatted_chars`` is the length of the readable form.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = formatted.sparkSession.sparkContext.broadcast(file.read())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary.value)
        current = None

        def result() -> tuple:
            conv_id, turns, said, loss_chars, learned, chars = current
            return conv_id, turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current[0]:
                    if current is not None:
                        done.append(result())
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                loss = slice(row["loss_start"] - row["start"], row["loss_end"] - row["start"])
                role, text, learned, readable = read_turn(tokenizer, np.frombuffer(row["ids"], "<u4"), loss)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(readable)
            yield table(done)
        if current is not None:
            yield table([result()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
