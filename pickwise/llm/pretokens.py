"""Cutting text where a byte-level BPE tokenizer always cuts it.

The split pattern of these tokenizers never lets a token run from a non-space
character into a following space, and treats runs of white space the same way as
``UNIT`` does. Each unit can therefore be encoded alone, and remembered, because
the same words return all the time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# An optional space before a run of other characters, or white space up to such a space.
UNIT = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

# What a worker may remember, and what an entry takes besides its characters. Frequent units come early.
REMEMBERED_BYTES, ENTRY_BYTES = 112 << 20, 190

# Longer units are rare.
LONGEST_REMEMBERED = 64


class UnitMemory(dict):
    """unit -> the bytes that ``encode`` makes of it."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.room = encode, REMEMBERED_BYTES

    def __missing__(self, unit: str) -> bytes:
        value = self.encode(unit)
        if self.room > 0 and len(unit) <= LONGEST_REMEMBERED:
            self[unit] = value
            self.room -= ENTRY_BYTES + len(unit) + len(value)
        return value


# The pieces that byte-level BPE encodes one by one; always parts of one unit.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def by_pieces(encode_piece: Callable[[str], bytes], join: Callable[[list[bytes]], bytes],
              pattern: regex.Pattern = PIECE) -> UnitMemory:
    """A memory of units whose pieces (by ``pattern``) are encoded by ``encode_piece``, remembered too, and joined."""

    def encode(unit: str) -> bytes:
        if unit[1:].isalpha() and (unit[0] == " " or unit[0].isalpha()):
            return encode_piece(unit)
        pieces = pattern.findall(unit)
        return encode_piece(unit) if len(pieces) == 1 else join([memory[piece] for piece in pieces])

    memory = UnitMemory(encode)
    return memory
