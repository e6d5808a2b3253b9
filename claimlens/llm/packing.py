"""Packing documents into training sequences of several lengths, practically without padding.

Whole windows of the longest size are cut off long documents first.  What is
left of each document, and every short one, goes to the tier of the smallest
window that holds it.  Tiers are packed from the longest down: each window
starts with a piece of its own tier, its gap is filled with whole pieces from
shorter tiers, and the last tokens with part of one more piece.  Windows of one tier form step groups
of equal token totals, so that every training step costs the same.

Each task packs its own input rows, so nothing is shuffled; it holds at most
``HELD_TOKENS`` tokens of unpacked pieces.  Only a task's very last window can
need padding.  Numbers of sequences and steps are unique but not gapless.

Defined results: null and empty texts hold only the end id; a null ``doc_id``
is packed like any other; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.tokens import TextEncoder

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 8 * 2048
HELD_TOKENS = 1_000_000
EMITTED_TOKENS = 2_000_000
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "window long, step_id long")


@dataclass(slots=True)
class Piece:
    """A stretch of one document's ids, as little-endian 32-bit bytes."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * tokens], self.doc_tokens),
                Piece(self.doc_id, self.start + tokens, self.ids[4 * tokens:], self.doc_tokens))


class Packer:
    """Packs one task's documents; ``take_rows`` returns the rows of finished sequences."""

    def __init__(self, tiers: tuple[int, ...], part: int, with_ids: bool):
        self.tiers = sorted(tiers, reverse=True)
        self.pools: dict[int, list[Piece]] = {t: [] for t in self.tiers}
        self.first = part << 33
        self.sequences = 0
        self.windows = dict.fromkeys([*self.tiers, 0], 0)
        self.held = self.emitted = 0
        self.with_ids = with_ids
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, longest, start = len(ids) // 4, self.tiers[0], 0
        while total - start >= longest:
            self.emit([Piece(doc_id, start, ids[4 * start:4 * (start + longest)], total)], longest)
            start += longest
        if start < total:
            self.hold(Piece(doc_id, start, ids[4 * start:], total))
        if self.held > HELD_TOKENS:
            self.pack(last=False)

    def hold(self, piece: Piece) -> None:
        self.pools[min(t for t in self.tiers if t >= len(piece))].append(piece)
        self.held += len(piece)

    def draw(self, tier: int) -> Piece:
        piece = self.pools[tier].pop()
        self.held -= len(piece)
        return piece

    def filler(self, gap: int) -> Piece | None:
        """A whole piece from the longest tier that surely fits, else as much of a piece of the shortest tier left."""
        stocked = [t for t in self.tiers if self.pools[t]]
        if not stocked:
            return None
        fitting = [t for t in stocked if t <= gap]
        piece = self.draw(fitting[0] if fitting else stocked[-1])
        if len(piece) > gap:
            piece, rest = piece.cut(gap)
            self.hold(rest)
        return piece

    def pack(self, last: bool) -> None:
        for tier in self.tiers:
            while self.pools[tier]:
                window = [self.draw(tier)]
                gap = tier - len(window[0])
                while gap and (piece := self.filler(gap)):
                    window.append(piece)
                    gap -= len(piece)
                if not gap:
                    self.emit(window, tier)
                elif last:
                    self.close(window, tier - gap)
                else:
                    for piece in window:
                        self.hold(piece)
                    return

    def close(self, pieces: list[Piece], tokens: int) -> None:
        """The task's last pieces, as full shorter windows and one that needs padding."""
        pieces = pieces[::-1]
        for tier in [*(t for t in self.tiers if t <= tokens), 0]:
            size = tier or tokens
            if not size or size > tokens:
                continue
            window, gap = [], size
            while gap:
                piece = pieces.pop()
                if len(piece) > gap:
                    piece, rest = piece.cut(gap)
                    pieces.append(rest)
                window.append(piece)
                gap -= len(piece)
            self.emit(window, tier)
            tokens -= size

    def emit(self, window: list[Piece], tier: int) -> None:
        """``tier`` 0 marks the window that is padded to the longest size."""
        length = tier or self.tiers[0]
        step = self.windows[tier] * length // STEP_TOKENS
        self.windows[tier] += 1
        step_id = self.first + step * len(self.windows) + [*self.windows].index(tier)
        offset = 0
        for p in window:
            row = (p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, self.first + self.sequences, offset, length, step_id)
            self.rows.append((*row, p.ids) if self.with_ids else row)
            offset += len(p)
        self.sequences += 1
        self.emitted += offset

    def take_rows(self, columns: list[str]) -> pd.DataFrame:
        rows, self.rows, self.emitted = self.rows, [], 0
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def packed(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence; every token is in exactly one piece.

    ``start`` and ``length`` place the piece in its document of ``doc_tokens``
    ids (with the end id), ``sequence_id`` and ``offset`` in its sequence.
    ``window`` is the sequence's padded length.  ``with_ids`` adds the ids as
    little-endian 32-bit bytes.
    """
    schema = SCHEMA + (", ids binary" if with_ids else "")
    columns = [field.split()[0] for field in schema.split(", ")]
    end = end_id.to_bytes(4, "little")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TextEncoder(Tokenizer.from_file(tokenizer))  # with its kept words, it goes when the task ends
        packer = Packer(tiers, TaskContext.get().partitionId(), with_ids)
        for frame in frames:
            for nameless, doc_id, text in zip(frame["nameless"], frame["doc_id"], frame["text"]):
                packer.add(None if nameless else doc_id, encode(text) + end)
                if packer.emitted >= EMITTED_TOKENS:
                    yield packer.take_rows(columns)
        packer.pack(last=True)
        yield packer.take_rows(columns)

    return docs.select(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text").mapInPandas(pack, schema)
