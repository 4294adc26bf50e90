"""Fast exact tokenising of whole texts with a `tokenizers` vocabulary file.

Byte-pair merges never cross the pieces that the tokenizer's own split pattern cuts, so each distinct
piece is merged once, by the tokenizer's model, and remembered. Ids equal those of
`Tokenizer.encode(text, add_special_tokens=False)`. Files of another make are encoded text by text.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from operator import attrgetter

import regex
from tokenizers import Tokenizer

#: The split pattern that a byte-level pre-tokenizer without one of its own uses.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_ID = attrgetter("id")
#: White space never joins a piece from the left, so a text can be cut in front of each run of it.
RUNS = re.compile(r"\s*\S+|\s+$")
#: Distinct chunks remembered by a worker before it starts afresh, some 200 bytes each. An idle worker keeps them while other jobs run.
REMEMBERED = 500_000


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a letter: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = {b: chr(b) for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b}
    rest = (b for b in range(256) if b not in plain)
    return plain | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class _Chunks(dict):
    """Ids of the chunks met so far; a new one is cut into pieces, and each new piece is merged."""

    def __init__(self, tokenizer: Tokenizer, pattern: regex.Pattern, only_lowers: bool):
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else None
        self.merge = tokenizer.model.tokenize
        self.pattern = pattern
        self.letters = byte_letters()
        self.only_lowers = only_lowers

    def __missing__(self, chunk: str) -> bytes:
        if not chunk:
            return b""
        if chunk[-1:].isspace():  # the white space goes on in the next chunk
            raise _OpenEnded
        if self.only_lowers and chunk.isascii():
            text = chunk.lower()
            if text != chunk:
                return self.setdefault(chunk, self[text])
        else:
            text = self.normalize(chunk) if self.normalize else chunk
        pieces = self.pattern.findall(text)
        if pieces == [chunk]:
            found = self._merged(chunk)
        else:
            found = b"".join([self[x] if x in self else self.setdefault(x, self._merged(x)) for x in pieces])
        self[chunk] = found
        return found

    def _merged(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isalnum()  # these bytes are written as themselves
        letters = piece if plain else piece.encode().decode("latin-1").translate(self.letters)
        return array("I", map(TOKEN_ID, self.merge(letters))).tobytes()


class _OpenEnded(Exception):
    pass


class TextEncoder:
    """Encodes texts to the bytes of little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        self.special = [x["content"] for x in made.get("added_tokens") or []]
        pattern = self._pattern(made.get("pre_tokenizer") or {})
        self.drops_space = pattern is not None and not pattern.search(" \n")
        only_lowers = self.drops_space and self._only_lowers(made.get("normalizer") or {})
        self.chunks = _Chunks(self.tokenizer, pattern, only_lowers) if pattern else None

    @staticmethod
    def _only_lowers(normalizer: dict) -> bool:
        """Whether ASCII text without white space only changes to lower case."""
        steps = normalizer.get("normalizers", [normalizer])
        kinds = {x.get("type") for x in steps if not (x.get("type") == "Replace" and x["pattern"] == {"Regex": r"\s+"} and x["content"] == " ")}
        return "Lowercase" in kinds and kinds <= {"Lowercase", "NFC", "NFD", "NFKC", "NFKD"}

    @staticmethod
    def _pattern(pre: dict) -> regex.Pattern | None:
        """What cuts the pieces, for the two usual forms of byte-level tokenizers."""
        steps = pre.get("pretokenizers", [pre])
        if [x.get("type") for x in steps] == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        if [x.get("type") for x in steps] == ["Split", "ByteLevel"]:
            split, letters = steps
            if split["behavior"] == "Removed" and split["invert"] and not letters["use_regex"] and not letters["add_prefix_space"]:
                return regex.compile(split["pattern"]["Regex"])
        return None

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.chunks is None or "\0" in text or any(x in text for x in self.special):
            return self._whole(text)
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
        body = text.rstrip(" \n\r\t")
        try:
            ids = b"".join(map(self.chunks.__getitem__, self._cut(body)))
        except _OpenEnded:
            return self._whole(text)
        return ids if len(body) == len(text) or self.drops_space else ids + self._whole(text[len(body) :])

    def _cut(self, text: str) -> list[str]:
        if self.drops_space:
            return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        if any(x in text for x in ("  ", "\n\n", " \n", "\n ", "\r")):
            return RUNS.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder of a file: what it remembers serves all tasks of the worker."""
    return TextEncoder(path)
