"""Encoding whole texts with a stored tokenizer, word by word.

The pre-tokenizers handled here never form a token across the border between a
word and the white space after it. A text's ids are therefore the ids of its
words in order, each with the white space before it, and a word needs the
tokenizer only the first time a worker meets it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from itertools import filterfalse

import numpy as np

# Words a worker remembers before it starts afresh; about 200 bytes each.
REMEMBERED_WORDS = 1_000_000
TOKENIZER_CALL = 20_000

# How tokenizers that keep white space, and those that drop it, split a plain word.
SPACED_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\n"
BARE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+"

# Python counts these control characters as white space, Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# White space other than spaces and line feeds.
RARE_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
SPACED_WORD = re.compile(r"\s*\S+|\s+\Z")
# Words whose letters mean the same to every Unicode version and normal form,
# and whose lower case doesn't depend on their neighbours: ASCII, Latin,
# Cyrillic, kana, common ideographs and usual punctuation.
PLAIN_WORD = re.compile("[ \n]?[!-~¡¿«»À-įı-žЀ-џ–—‘’“”…、。ぁ-ゖァ-ヺー一-龥]+")
# Byte-level vocabularies write these bytes as the characters from 256 on.
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
SPACE_SIGN = chr(BYTE_SIGNS[32])


def holds_any(text: str, characters: str) -> bool:
    """Whether any of a few characters occurs in a text; faster than a pattern over long texts."""
    return any(map(text.__contains__, characters))


class WordMemory(dict):
    """Encoded words.

    New words are encoded many at once, unless ``encode_new`` is as quick with
    single ones: then they needn't be looked for first.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], single: bool = False):
        super().__init__()
        self.encode_new, self.single = encode_new, single

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        (found,) = self.encode_new([word])
        self[word] = found
        return found

    def joined(self, words: list[str]) -> bytes:
        """The encoded words in order."""
        if self.single:
            return b"".join(map(self.__getitem__, words))
        new = list(set(filterfalse(self.__contains__, words)))
        if new:
            if len(self) + len(new) > REMEMBERED_WORDS:
                self.clear()
                new = list(set(words))
            for i in range(0, len(new), TOKENIZER_CALL):
                part = new[i : i + TOKENIZER_CALL]
                self.update(zip(part, self.encode_new(part)))
        return b"".join(map(self.__getitem__, words))


class PieceMemory(dict):
    """Encoded pieces of words; a new one is encoded when it is looked up."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        signs = piece.replace(" ", SPACE_SIGN)
        if not piece.isascii() or piece == "\n":
            signs = piece.encode().decode("latin-1").translate(BYTE_SIGNS)
        ids = [token.id for token in self.model.tokenize(signs)]
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class PieceEncoder:
    """Encodes plain words from their pieces, everything else with the whole tokenizer.

    A tokenizer splits words into pieces before it forms tokens, and pieces
    repeat more often than words. Its model, asked for one new piece at a time,
    costs a fraction of the whole tokenizer. ``pieces`` is the tokenizer's split
    pattern for plain words, and ``lower`` says whether it lower-cases.
    """

    def __init__(self, tokenizer, pieces: str, lower: bool):
        self.tokenizer, self.lower = tokenizer, lower
        self.split = re.compile(pieces).findall
        self.pieces = PieceMemory(tokenizer.model)

    def encode(self, word: str) -> bytes:
        """A string's ids as little-endian unsigned 32-bit bytes."""
        if word.isascii() and word.removeprefix(" ").isalpha():
            # Letters after at most one space are a single piece.
            return self.pieces[word.lower() if self.lower else word]
        if PLAIN_WORD.fullmatch(word):
            return b"".join(map(self.pieces.__getitem__, self.split(word.lower() if self.lower else word)))
        (whole,) = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)
        return np.array(whole.ids, dtype="<u4").tobytes()

    def __call__(self, words: list[str]) -> list[bytes]:
        return list(map(self.encode, words))


class SpacedEncoder:
    """Encodes texts whose tokens keep the white space before a word.

    ``encode_new`` maps strings to ids as little-endian unsigned 32-bit bytes.
    It must split as byte-level tokenizers do: white space only starts a
    token, and a line feed before a word is a token of its own.
    """

    PIECES, LOWER = SPACED_PIECES, False

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new = encode_new
        single = isinstance(encode_new, PieceEncoder)
        self.even = WordMemory(self._encode_words, single)
        self.uneven = WordMemory(encode_new, single)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return self.encode_new([w if w[0] == "\n" else " " + w for w in words])

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        rare = holds_any(text, RARE_SPACES)
        if rare and holds_any(text, SEPARATORS):
            return self.encode_new([text])[0]
        # A line feed put in front makes the first word like every other; its
        # own token, four bytes, is taken off again.
        spaced = ("\n" + text).replace("\n", " \n")
        # Anything but a single space or line feed between two words.
        if rare or "  " in spaced or "\n " in spaced or spaced[-1] in " \n":
            return self.uneven.joined(SPACED_WORD.findall(text))
        return self.even.joined(spaced.split(" ")[1:])[4:]


class BareEncoder:
    """Encodes texts for tokenizers that drop all white space and lower-case the rest."""

    PIECES, LOWER = BARE_PIECES, True

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new = encode_new
        self.words = WordMemory(encode_new, isinstance(encode_new, PieceEncoder))

    def encode(self, text: str) -> bytes:
        if holds_any(text, SEPARATORS):
            return self.encode_new([text])[0]
        return self.words.joined(text.split())


def tokenizer_definition(file_name: str, folder: str | None = None) -> str:
    """The text of a stored tokenizer; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return file.read()


_encoders: dict[tuple[int, type], SpacedEncoder | BareEncoder] = {}


def text_encoder(definition: str, kind: type) -> SpacedEncoder | BareEncoder:
    """This worker's encoder for a tokenizer definition, kept between tasks."""
    key = (hash(definition), kind)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        _encoders.clear()
        _encoders[key] = kind(PieceEncoder(tokenizer, kind.PIECES, kind.LOWER))
    return _encoders[key]
