"""Byte-level BPE as a reduction over a tree, and decoding up the same kind of tree.

The encoding of a string is built from those of its halves. Only tokens near the seam
can change: the last and first few are encoded again as one string, and the window
grows until the new tokens and their outer neighbours are stable as pairs. That is
enough: merges inside a stretch don't depend on what lies outside unless one crosses
its edge, and the first merge to cross an edge between two tokens would also happen if
the two stood alone. Texts are cut at the split pattern first, where nothing merges.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pickwise.llm.pretokens import UNIT, UnitMemory, by_pieces

# Shorter strings are merged directly; the tree's own steps would cost more than they save there.
LEAF_BYTES = 12

# Neighbouring tokens whose common encoding a worker remembers: the same ones meet all the time.
REMEMBERED_PAIRS = 100_000


class Bpe:
    """Encoding and decoding by a table of ranks (token bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.pairs: dict[tuple[int, int], list[int]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of a short string: join the neighbours of the lowest rank, leftmost first, while any join."""
        find, none = self.ranks.get, len(self.ranks) + (1 << 32)
        cuts = list(range(len(data) + 1))
        ranks = [find(data[i:i + 2], none) for i in range(len(data) - 1)]
        while ranks and (low := min(ranks)) < none:
            at = ranks.index(low)
            del cuts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = find(data[cuts[at - 1]:cuts[at + 1]], none)
            if at < len(ranks):
                ranks[at] = find(data[cuts[at]:cuts[at + 2]], none)
        return [self.ranks[data[i:j]] for i, j in zip(cuts, cuts[1:], strict=False)]

    def _pair(self, left: int, right: int) -> list[int]:
        """The encoding of two tokens side by side."""
        ids = self.pairs.get((left, right))
        if ids is None:
            ids = self.merge(self.tokens[left] + self.tokens[right])
            if len(self.pairs) < REMEMBERED_PAIRS:
                self.pairs[left, right] = ids
        return ids

    def _stable(self, left: Sequence[int], right: Sequence[int]) -> bool:
        """Whether the last token of ``left`` and the first of ``right`` stay as they are side by side."""
        return not left or not right or self._pair(left[-1], right[0]) == [left[-1], right[0]]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two strings' concatenation, from their encodings."""
        window, size = self._pair(left[-1], right[0]), 1
        if window == [left[-1], right[0]]:
            return left + right
        while True:
            head, tail = left[:-size], right[size:]
            if self._stable(head, window) and self._stable(window, tail):
                return head + window + tail
            size *= 2
            window = self.merge(self.decode(left[-size:] + right[:size]))

    def encode_bytes(self, data: bytes) -> list[int]:
        """Ids of a string by halving it; equal to merging it as a whole."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.encode_bytes(data[:middle]), self.encode_bytes(data[middle:]))

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern; a match that is a token is never taken apart."""
        data = piece.encode()
        return [self.ranks[data]] if data in self.ranks else self.encode_bytes(data)

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes of some ids; long lists are decoded by halves."""
        if len(ids) > 1 << 16:
            return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.cache
def load_ranks(path: str) -> Bpe:
    """The ranks in a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Bpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@functools.cache
def _memory(path: str) -> UnitMemory:
    """unit -> its ids as the bytes of 32-bit integers."""
    bpe = load_ranks(path)
    return by_pieces(lambda piece: np.array(bpe.encode_piece(piece), np.int32).tobytes(), b"".join)


def encode_text(text: str | None, ranks_path: str) -> np.ndarray:
    """The ids of a whole text, special tokens being ordinary text; null text has none."""
    return np.frombuffer(b"".join(map(_memory(ranks_path).__getitem__, UNIT.findall(text or ""))), np.int32)


def encode(text: Column | str, ranks_path: str) -> Column:
    """The ids of each text as array<int>; null and empty texts have none."""

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        rows = [encode_text(text.as_py(), ranks_path) for text in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))

    return ids(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that an array of ids stands for; null has none."""

    @arrow_udf("binary")
    def data(column: pa.Array) -> pa.Array:
        bpe = load_ranks(ranks_path)
        return pa.array([bpe.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in column], pa.binary())

    return data(ids)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text of ``docs``: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are those of the decimal ids joined by commas and of the decoded bytes, in
    lowercase hexadecimal. They are taken where the ids are made, so that no ids travel.
    Null texts are empty, and every row gives one, whether its doc_id is null, repeated or neither.
    """

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe, rows = load_ranks(ranks_path), []
        for text in texts:
            ids = encode_text(text.as_py(), ranks_path).tolist()
            said = ",".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(said).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
        counts, said, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(said, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("of")).select("doc_id", "of.*")
