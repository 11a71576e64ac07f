"""Token ids of the pieces that a byte-level BPE tokenizer splits a text into.

A tokenizer file of the `tokenizers` library says how a text is split before
merging.  Pieces repeat a lot, so each is merged once and remembered.  Texts
whose characters could be classed differently by another Unicode version, or
that hold one of the tokenizer's special strings, are left to the library.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The split of a ByteLevel pre-tokenizer that has no pattern of its own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters outside these ranges send a text to the library itself.
UNUSUAL = regex.compile(r"[^\t\n\r\x20-\x7e\xa1-įĲ-ɏ‐-‧]")
# Words, and as many pieces, that one encoder remembers; beyond it, new ones are merged each time.
REMEMBERED = 340_000


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None):
    """The tokenizer file, shipped to the executors once, as a broadcast ``TokenizerFile``; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(TokenizerFile(file.read()))


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


LETTERS = _byte_letters()


def split_rule(spec: dict) -> tuple[str, bool] | None:
    """(pattern, lower-case first) if the file's steps are the ones known here, else None."""
    before, normal = spec["pre_tokenizer"] or {}, spec["normalizer"]
    steps = before.get("pretokenizers", [before])
    if spec["model"]["type"] != "BPE" or steps[-1].get("type") != "ByteLevel" or steps[-1]["add_prefix_space"]:
        return None
    if len(steps) == 1 and steps[0]["use_regex"] and normal is None:
        return BYTE_LEVEL_SPLIT, False
    known = [s["type"] for s in (normal or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
    if known and len(steps) == 2 and steps[0].get("behavior") == "Removed" and steps[0]["invert"] and not steps[1]["use_regex"]:
        return steps[0]["pattern"]["Regex"], True
    return None


class Pieces(dict):
    """Piece to token ids as little-endian 32-bit bytes, merged when first asked for."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode("utf-8").decode("latin-1").translate(LETTERS)
        ids = b"".join(t.id.to_bytes(4, "little") for t in self.merge(letters))
        if len(self) < REMEMBERED:
            self[piece] = ids
        return ids


class Encoder(dict):
    """Token ids of whole texts; as a dict, the ids of a word with the space before it, if spaces count.

    A split at single spaces never divides a piece, so words are looked up
    first, and only new ones are split into pieces.
    """

    def __init__(self, text: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(text)
        spec = json.loads(text)
        rule = split_rule(spec)
        self.split = regex.compile(rule[0]).findall if rule else None
        self.lower = bool(rule and rule[1])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pieces = Pieces(self.tokenizer.model.tokenize)

    def __missing__(self, word: str) -> bytes:
        spaced = word if self.lower else " " + word
        # A word of letters is one piece.
        ids = self.pieces[spaced] if word.isalpha() else b"".join(map(self.pieces.__getitem__, self.split(spaced)))
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def usual(self, text: str) -> bool:
        return self.split is not None and not UNUSUAL.search(text) and not any(s in text for s in self.special)

    def parts(self, text: str) -> Iterator[bytes]:
        """The ids of a text in order, in parts: exactly those of the library without begin and end tokens."""
        if not self.usual(text):
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            return iter([array("I", found).tobytes()])
        if self.lower:
            return map(self.__getitem__, text.lower().split())
        if "  " in text:  # a run of spaces is one piece with what follows it
            return map(self.pieces.__getitem__, self.split(text))
        first, *words = text.split(" ")
        return chain(map(self.pieces.__getitem__, self.split(first)), map(self.__getitem__, words))

    def ids(self, text: str) -> bytes:
        return b"".join(self.parts(text))

    def count(self, text: str) -> int:
        return sum(map(len, self.parts(text))) // 4


def load(text: str) -> Encoder:
    """An encoder for a tokenizer file's text."""
    return Encoder(text)


class TokenizerFile:
    """A tokenizer file's text with the encoder that each process builds from it.

    A worker keeps the encoder with the broadcast value, for all tasks of a
    job, and frees it when it turns to another job.
    """

    def __init__(self, text: str):
        self.text = text

    def __reduce__(self):
        return TokenizerFile, (self.text,)

    @cached_property
    def encoder(self) -> Encoder:
        return load(self.text)


def whole_tokens(encoder: Encoder) -> dict[str, int]:
    """Vocabulary strings proved to encode alone, as one piece, into the one token that they name.

    Not every vocabulary string does: merges may take another path, and some
    strings are split into several pieces first or are no complete characters.
    """
    if encoder.split is None or encoder.lower:
        return {}
    back = {ord(letter): byte for byte, letter in LETTERS.items()}
    candidates = []
    for token, number in encoder.tokenizer.get_vocab(with_added_tokens=False).items():
        try:
            candidates.append((bytes(back[ord(c)] for c in token).decode("utf-8"), number))
        except (UnicodeDecodeError, KeyError):
            continue
    encoded = encoder.tokenizer.encode_batch([s for s, _ in candidates], add_special_tokens=False)
    return {s: number for (s, number), e in zip(candidates, encoded)
            if e.ids == [number] and encoder.usual(s) and encoder.split(s) == [s]}
