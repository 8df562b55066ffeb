"""Token ids of whole texts, with each distinct word encoded once.

A tokenizer splits a text by a pattern and then encodes each part for itself. So parts go to the
tokenizer once per worker process and later ones are looked up. Texts of ASCII and Western European
letters are split by the tokenizer's own pattern. Others are split at white space, across which no
pattern joins characters.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Runs of white space that belong to no word, and words with the space before them.
_PIECES = re.compile(r"\s+(?!\S)| ?\S+|\s+")
#: White space that regular expression engines judge differently, or that normal forms change.
_UNUSUAL = re.compile(r"[^\S \n\r\t]")
#: Anything but ASCII and the letters of Latin-1.
_RARE = re.compile(r"[^\x00-\x7eÀ-ÖØ-öø-ÿ]")
#: What either of them may find. Most texts have none of it and are searched once.
_DOUBTFUL = re.compile(r"[^ -~\n\r\tÀ-ÖØ-öø-ÿ]")
#: What byte-level tokenizers split by unless they say otherwise.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A word of letters that every normal form keeps, perhaps with a mark after it.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|]*)")


def _byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself where it is visible."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


_BYTE_CHARACTERS = _byte_characters()
_SPACE = chr(_BYTE_CHARACTERS[0x20])


def _split_pattern(settings: dict) -> re.Pattern:
    """The tokenizer's split pattern for texts without rare characters."""
    steps = settings["pre_tokenizer"].get("pretokenizers", [settings["pre_tokenizer"]])
    pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), _BYTE_LEVEL)
    # The classes of letters and digits, first where they stand in brackets.
    for name, members in (("L", "A-Za-zÀ-ÖØ-öø-ÿ"), ("N", "0-9")):
        pattern = re.sub(r"(\[[^\]]*)\\p\{%s\}" % name, lambda m: m[1] + members, pattern).replace(r"\p{%s}" % name, f"[{members}]")
    # Most parts are words, and no other alternative starts like one, so they can be tried first.
    return re.compile("|".join(sorted(pattern.split("|"), key=lambda x: not x.startswith(("[A-Za-z", " ?[A-Za-z")))))


class TextEncoder(dict):
    """Encodes texts with the tokenizer file at ``path``, without special tokens.

    The strings of special tokens are ordinary text. Maps each known piece to its ids, as bytes that
    only have to be joined. At most ``remembered`` pieces are kept; beyond that the table starts anew.
    """

    def __init__(self, path: str, remembered: int = 800_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.folds = self.tokenizer.normalizer is not None
        self.remembered = remembered
        self.parts = _split_pattern(json.loads(self.tokenizer.to_str())).findall
        self.simple = False

    def __missing__(self, piece: str) -> bytes:
        plain = None if self.simple else _PLAIN.fullmatch(piece)
        if self.simple:
            word = piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = [t.id for t in self.merge(word)]
        elif plain:
            # Plain words need no splitting, so they go straight to the merges.
            word, mark = plain.groups()
            word = word.strip().lower() if self.folds else word
            if word.isascii():
                word = word.replace(" ", _SPACE)
            else:
                word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = [t.id for t in self.merge(word)]
            if mark:
                ids += [t.id for t in self.merge(mark)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = np.array(ids, dtype=np.uint32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        doubtful = _DOUBTFUL.search(text)
        if doubtful and _UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if len(self) > self.remembered:
            self.clear()
        self.simple = not (doubtful and _RARE.search(text))
        pieces = self.parts(text.lower() if self.folds else text) if self.simple else _PIECES.findall(text)
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), dtype=np.uint32)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a worker process, which its later tasks go on with."""
    return TextEncoder(path)
