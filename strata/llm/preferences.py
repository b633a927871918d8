"""Preference pairs as one prompt and two masked completions.

A chosen and a rejected conversation usually share their first turns. The longest common run of
turns is rendered and encoded once, as the prompt. What follows in each conversation becomes its
completion, with a mask that is 1 for the tokens a model should learn: those that the assistant
wrote, and the mark that ends its turn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
TURN_START, TURN_END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"

#: Characters encoded together. The tokenizer holds about a hundred bytes per token meanwhile.
CHARS_AT_ONCE = 1 << 18

Pieces = list[tuple[str, int]]


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns the two arrays of turns share from the start."""
    same = F.zip_with(chosen, rejected, lambda one, other: one.eqNullSafe(other))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int")


def render(turns: list[dict[str, Any]], opened: str | None) -> Iterator[tuple[str, int]]:
    """Pieces of text with 1 where the model learns them.

    ``opened`` is the role whose turn the prompt has opened already. A null role counts as user,
    a null text as empty.
    """
    for k, turn in enumerate(turns):
        role, text = turn["role"] or "user", turn["text"] or ""
        if k or role != opened:
            yield f"{TURN_START}{role}\n", 0
        yield f"{text}{TURN_END}", int(role == TRAINED_ROLE)


def rendered(row: dict[str, Any]) -> tuple[dict[str, Any], Pieces, Pieces, Pieces]:
    """A row with the pieces of its prompt (always one), chosen and rejected completion."""
    firsts = {side[0]["role"] for side in (row["chosen"], row["rejected"]) if side}
    opened = TRAINED_ROLE if firsts == {TRAINED_ROLE} else None
    prompt = "".join(text for text, _ in render(row["prompt"], None))
    prompt += f"{TURN_START}{opened}\n" if opened else ""
    return (row, [(prompt, 0)], list(render(row["chosen"], opened)),
            list(render(row["rejected"], opened)))


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rendered rows, as many at once as hold about ``CHARS_AT_ONCE`` characters."""
    held, size = [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            held.append(rendered(batch.slice(k, 1).to_pylist()[0]))
            size += sum(len(text) for part in held[-1][1:] for text, _ in part)
            if size >= CHARS_AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


def completion(pieces: Pieces, ids: dict[str, np.ndarray]) -> dict[str, Any]:
    """The text, ids and mask of a completion, given the ids of every piece of text."""
    found = [ids[text] for text, _ in pieces]
    return {"text": "".join(text for text, _ in pieces),
            "ids": np.concatenate([np.empty(0, np.int32), *found]),
            "mask": np.repeat(np.array([bit for _, bit in pieces], np.int32),
                              np.array([len(one) for one in found], int))}


_ENCODERS: dict[str, Tokenizer] = {}


def encoder(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = Tokenizer.from_file(path)
        _ENCODERS[path].encode_special_tokens = True
    return _ENCODERS[path]


def format_pairs(pairs: DataFrame, id_column: str, tokenizer: str | None = None) -> DataFrame:
    """One row per row of ``pairs``, whose ``chosen`` and ``rejected`` are arrays of
    ``struct<role, text>``.

    Returns the id, ``shared_turns``, ``prompt`` with ``prompt_ids``, and for each side its text,
    ids and mask. If both completions start with the assistant, the prompt ends by opening its
    turn. Equal conversations leave empty completions; a null conversation counts as empty.
    Repeated rows are formatted each. Some rows are encoded together, equal texts among them once.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    turns = "array<struct<role:string, text:string>>"
    sides = [F.coalesce(F.col(side).cast(turns), F.array().cast(turns)).alias(side)
             for side in ("chosen", "rejected")]
    split = pairs.select(F.col(id_column).alias("pair_id"), *sides).withColumn(
        "shared_turns", common_turns(F.col("chosen"), F.col("rejected")))
    split = split.select(
        "pair_id", "shared_turns", F.slice("chosen", 1, F.col("shared_turns")).alias("prompt"),
        *[F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1))).alias(side)
          for side in ("chosen", "rejected")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches):
            texts = list({text: None for _, *parts in rows for part in parts for text, _ in part})
            ids = {text: np.array(found.ids, np.int32) for text, found in zip(
                texts, encoder(path).encode_batch_fast(texts, add_special_tokens=False),
                strict=True)}
            yield pa.RecordBatch.from_pylist([
                {"pair_id": row["pair_id"], "shared_turns": row["shared_turns"],
                 "prompt": prompt[0][0], "prompt_ids": ids[prompt[0][0]],
                 "chosen": completion(chosen, ids), "rejected": completion(rejected, ids)}
                for row, prompt, chosen, rejected in rows], SCHEMA)

    side = pa.struct([("text", pa.string()), ("ids", pa.list_(pa.int32())),
                      ("mask", pa.list_(pa.int32()))])
    SCHEMA = pa.schema([("pair_id", pa.int64()), ("shared_turns", pa.int32()),
                        ("prompt", pa.string()), ("prompt_ids", pa.list_(pa.int32())),
                        ("chosen", side), ("rejected", side)])
    completion_type = "struct<text:string, ids:array<int>, mask:array<int>>"
    return split.withColumn("pair_id", F.col("pair_id").cast("long")).mapInArrow(
        encode, f"pair_id long, shared_turns int, prompt string, prompt_ids array<int>, "
                f"chosen {completion_type}, rejected {completion_type}")
