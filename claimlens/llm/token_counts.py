"""Token counts without merging most words.

A vocabulary holds many whole words.  Encoding every vocabulary entry once,
before the corpus is read, proves which strings come out as a single token.
In the corpus, words from that list count one each; only the rest go through
the tokenizer's merges, once per worker.

The word rules are those of the word tokenizer's file: lower case, white
space dropped, contractions, runs of letters, single digits and runs of other
signs.  Text parts with characters outside printable Latin, and texts that
contain a special token, are left to the library as a whole.

Defined results: a null text is empty, with no bytes and no tokens.
"""

from __future__ import annotations

import functools
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.tokens import Kept, WordIds, byte_characters

#: Ends a vocabulary entry that closes a word.
WORD_END = "</w>"
#: Characters for which lower case and word rules are the same in every Unicode version.
PLAIN = re.compile("[\t\n\r\x20-\x7e¡-ž]*")
#: Contractions, runs of letters, single digits, and runs of other visible signs.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
LETTERS = re.compile("[a-z]+")
#: Latin-1 signs that Python counts as letters or digits of words, and the tokenizer as other number signs.
NUMBER_SIGNS = re.compile("[²³¹¼½¾]")


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Words that the tokenizer encodes as exactly one token, proved by encoding each vocabulary entry."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    names = (name.removesuffix(WORD_END) for name in tokenizer.get_vocab(with_added_tokens=False))
    candidates = {bytes(map(byte.__getitem__, name)).decode(errors="replace") for name in names}
    words = [w for w in sorted(candidates) if WORDS.fullmatch(w) and PLAIN.fullmatch(w) and w == w.lower()]
    return frozenset(w for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)) if len(e.ids) == 1)


class WordCounts(Kept):
    """Token counts of single words that need merging."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.word = WordIds(tokenizer, "")

    def make(self, text: str) -> int:
        if LETTERS.fullmatch(text):
            return len(self.word(text)) // 4
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


class PartCounts(Kept):
    """Token counts of text parts between spaces."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.single = single_tokens(tokenizer)
        self.merged = WordCounts(tokenizer)

    def make(self, part: str) -> int:
        if not PLAIN.fullmatch(part) or NUMBER_SIGNS.search(part):
            return self.merged.make(part)
        return sum(1 if word in self.single else self.merged[word] for word in WORDS.findall(part.lower()))


class TokenCounter:
    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.counts = PartCounts(tokenizer)
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.specials):
            return self.counts.merged.make(text)
        return sum(map(self.counts.__getitem__, text.split(" ")))


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([*map(counter(tokenizer), texts)], dtype="int64")

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
