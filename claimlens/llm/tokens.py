"""Token ids of whole texts by the tokenizers library, each distinct word encoded once per worker.

Texts are cut into units that every tokenizer here encodes on their own: words
of Latin letters with the space before them, the signs after a word, single line
ends between visible characters, and whatever else lies between such places.
A single space before a visible character always begins a unit: byte-level
tokenizers attach it to what follows, word tokenizers drop it.  So a text's ids
are those of its units, one after the other, and units repeat.  Each worker
keeps the ids of the units it has met; the library encodes only new ones.
Texts that contain a special token's opening characters are encoded whole,
because a special token ends the text before it.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer

#: Latin letters, and signs that every tokenizer here separates from them.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-įı-ž", r"!-&(-/:-@\[-`{-~"
UNIT = re.compile(rf" ?[{LETTERS}]++(?=[{SIGNS}]*+(?: \S|\n\S|\Z))"
                  rf"|(?<=[{LETTERS}])[{SIGNS}]++(?= \S|\n\S|\Z)"
                  r"|(?<=\S)\n(?=\S)"
                  r"| ?.+?(?= \S|(?<=\S)\n\S|\Z)", re.DOTALL)
WORD = re.compile(f"( ?)([{LETTERS}]+)")
KEPT_PARTS, LONGEST_KEPT = 150_000, 64


class Kept(dict):
    """Values by text part, made once; a full store becomes the older one, and what is used again moves on.

    Parts above ``LONGEST_KEPT`` characters, such as texts without spaces, are made each time.
    """

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def make(self, part: str):
        raise NotImplementedError

    def __missing__(self, part: str):
        value = self.older.get(part)
        if value is None:
            value = self.make(part)
            if len(part) > LONGEST_KEPT:
                return value
        if len(self) >= KEPT_PARTS:
            self.older = dict(self)
            self.clear()
        self[part] = value
        return value


class UnitIds(Kept):
    """Bytes of the 32-bit ids of text units."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.words = {space: WordIds(tokenizer, space) for space in ("", " ")}

    def make(self, unit: str) -> bytes:
        if word := WORD.fullmatch(unit):
            return self.words[word[1]](word[2])
        return ids_of(self.tokenizer, unit)


class WordIds:
    """Ids of a word of Latin letters: the tokenizer's merges alone, as its other steps are known for such words."""

    def __init__(self, tokenizer: Tokenizer, before: str):
        self.merge = tokenizer.model.tokenize
        (start, _), = tokenizer.pre_tokenizer.pre_tokenize_str(before + "a")
        self.start = start.removesuffix("a")
        self.lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.table = dict(enumerate(byte_characters()))
        self.coded = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def __call__(self, word: str) -> bytes:
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.table)
        return b"".join([self.coded[t.id] for t in self.merge(self.start + word)])


def ids_of(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def byte_characters() -> list[str]:
    """The visible character that stands for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TextEncoder:
    """Ids of texts as little-endian 32-bit bytes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.units = UnitIds(tokenizer)
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, specials))) if specials else None

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.special and self.special.search(text):
            return ids_of(self.tokenizer, text)
        return b"".join(map(self.units.__getitem__, UNIT.findall(text)))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the life of the worker."""
    return TextEncoder(Tokenizer.from_file(path))
