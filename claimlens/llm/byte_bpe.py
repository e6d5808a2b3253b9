"""Byte-level BPE over a rank file: encoding with character offsets, and decoding.

The ranks become a tokenizers model: every byte is written as one visible
character, and each token's merges are all its splits into two known tokens,
in rank order.  The split pattern cuts a text into pieces that are encoded on
their own; a piece that is itself a token is taken whole.

Decoding joins the tokens' bytes.  A character may be split over several
tokens, so bytes are joined over the whole document before they are read as
text.

Defined results: null and empty texts have no ids and decode to the empty text.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from claimlens.llm.tokens import TextEncoder, byte_characters

#: Contractions, letters, numbers and other signs with a space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def tokenizer_of(tokens: list[bytes]) -> Tokenizer:
    """A tokenizers model that merges as the ranks say."""
    table = byte_characters()
    names = ["".join(table[b] for b in t) for t in tokens]
    rank = {name: i for i, name in enumerate(names)}
    merges = []
    for name in names:
        splits = [(name[:i], name[i:]) for i in range(1, len(name)) if name[:i] in rank and name[i:] in rank]
        merges += sorted(splits, key=lambda pair: (rank[pair[0]], rank[pair[1]]))
    made = Tokenizer(models.BPE(vocab=rank, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                                                  pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return made


class ByteCoder:
    """The tokenizer of one rank file, and the way back from its ids to bytes."""

    def __init__(self, path: str):
        self.tokens = read_ranks(path)
        self.size = np.array([len(t) for t in self.tokens], np.int64)

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        return tokenizer_of(self.tokens)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each token; a character split over tokens belongs to all of them."""
        text = np.frombuffer(self.decode(ids), np.uint8)
        begins = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
        ends = np.cumsum(self.size[ids])
        return begins[ends - self.size[ids] + 1] - 1, begins[ends]


@functools.lru_cache(maxsize=2)
def coder(path: str) -> ByteCoder:
    return ByteCoder(path)


def encoded(docs: DataFrame, ranks: str, offsets: bool = False) -> DataFrame:
    """``docs`` ``doc_id`` with ``ids``; with ``offsets`` also ``starts`` and ``ends``, each token's characters."""

    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>" if offsets else "ids array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        c = coder(ranks)
        encode_text = TextEncoder(c.tokenizer)  # with its kept words, it goes when the task ends
        for texts in batches:
            rows = [np.frombuffer(encode_text(t), "<i4") for t in texts]
            out = {"ids": rows}
            if offsets:
                spans = [c.offsets(r) if len(r) else (r, r) for r in rows]
                out |= {"starts": [a.astype(np.int32) for a, _ in spans], "ends": [b.astype(np.int32) for _, b in spans]}
            yield pd.DataFrame(out)

    return docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")


def decoded(rows: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``content``, the bytes that the ids stand for."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        c = coder(ranks)
        return pd.Series([c.decode(np.asarray(x, np.int64)) for x in ids], dtype=object)

    return rows.select("doc_id", "ids", decode("ids").alias("content"))
