"""Packing documents into training sequences with vector best-fit.

Every sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths, which is what attention within each document
costs).  Pieces are placed from long to short, each into the open sequence that
fits it best under every capacity; where none does, a new one is opened.

Only documents longer than a sequence are cut, into pieces of a whole sequence;
what is left over comes first, as piece 0.

Pieces are packed in groups of about `GROUP`, dealt by a hash, so that the work
and the memory of a task stay the same at every size.  Each group leaves at most
a few sequences unfilled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.llm.token_ids import byte_encoder
from creditwh.sources.warehouse import stored

#: Pieces packed together.
GROUP = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, tokens: int) -> DataFrame:
    """One row per piece: its place in the document's ids and their checksum."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(tokenizer_file)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                first = len(ids) % tokens or tokens
                for piece, end in enumerate(range(first, len(ids) + 1, tokens)):
                    start = max(0, end - tokens) if piece else 0
                    out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_fit(
    lengths: np.ndarray, capacities: np.ndarray, rule: str, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece.

    `rule` is "norm" (the smallest weighted distance between what is left of a
    sequence and what the piece needs) or "dot" (the largest weighted dot
    product of the two), both taken as shares of the capacities.
    """
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1)
    weights = weights / capacities.astype(float) ** 2
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    count = 0
    # Sequences with the same room left are alike: one slot holds them all.
    slots: dict[tuple[int, ...], int] = {}
    alike: list[list[int]] = []
    unused: list[int] = []
    room = np.full((64, 3), -1, np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = needs[piece]
        left = room[: len(alike)]
        fits = np.flatnonzero((left >= need).all(axis=1))
        if len(fits):
            left = left[fits]
            if rule == "norm":
                chosen = np.argmin((left - need) ** 2 @ weights)
            else:
                chosen = np.argmax(left @ (weights * need))
            slot = int(fits[chosen])
            before = room[slot].copy()
            at = alike[slot].pop()
            if not alike[slot]:
                del slots[tuple(before.tolist())]
                room[slot] = -1
                unused.append(slot)
        else:
            before, at, count = capacities, count, count + 1
        sequence[piece], offset[piece] = at, capacities[0] - before[0]
        after = before - need
        if (after > 0).all():
            key = tuple(after.tolist())
            if key not in slots:
                if not unused:
                    unused.append(len(alike))
                    alike.append([])
                    if len(alike) > len(room):
                        room = np.concatenate([room, np.full_like(room, -1)])
                slots[key] = unused.pop()
                room[slots[key]] = after
            alike[slots[key]].append(at)
    return sequence, offset


def _packer(
    capacities: np.ndarray, rule: str, weights: np.ndarray
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        sequence, offset = best_fit(group["length"].to_numpy(), capacities, rule, weights)
        group["sequence_id"] = group["packed_in"] * 2**32 + sequence
        return group.assign(offset=offset).drop(columns="packed_in")

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    tokens: int = 1024,
    documents: int | None = None,
    attention: int | None = None,
    rule: str = "norm",
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
) -> DataFrame:
    """One row per piece of every row of `docs` (doc_id, text; other columns are
    ignored): doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    `documents` and `attention` are the other two capacities; None leaves them
    as wide as a sequence of `tokens` can need.  `attention` must leave room for
    a piece of `tokens`.  `weights` are those of the three residuals.

    NULL and empty texts hold the end id alone.  Repeated rows are packed one by
    one; rows without a doc_id are left out.  An empty input gives an empty
    result.  Reruns give the same packing.
    """
    capacities = np.array([tokens, documents or tokens, attention or tokens * tokens], np.int64)
    if capacities[2] < tokens * tokens:
        raise ValueError("attention capacity is smaller than the cost of one full piece")
    docs = docs.filter("doc_id IS NOT NULL")
    pieces = stored(document_pieces(docs, tokenizer_file, end_id, tokens))
    groups = 1 + pieces.count() // GROUP
    dealt = pieces.withColumn(
        "packed_in", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    )
    return dealt.groupBy("packed_in").applyInPandas(
        _packer(capacities, rule, np.array(weights)), f"{PIECES}, sequence_id long, offset long"
    )
