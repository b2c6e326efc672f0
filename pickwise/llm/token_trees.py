"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where the tokenizer always cuts. A tree over the
segments holds sums of their characters and tokens. An edit encodes only the segments it
touches, and a neighbour if it changes a character at a cut, then mends the sums above.
The sums of the segments can be stored with the text, so that later edits start from them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pickwise.llm.pretokens import WHITE_SPACE
from pickwise.llm.token_files import encode_text

SEGMENT_CHARS = 512

# A segment ends before white space that follows another character, and where letters or digits end.
_CUT = regex.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])|(?<=\\p{{L}})(?=\\P{{L}})|(?<=\\p{{N}})(?=\\P{{N}})")

SEGMENTS = "array<struct<chars: int, tokens: int>>"
COUNTS = f"struct<before: long, after: long, encoded_chars: long, text: string, segments: {SEGMENTS}>"


class TokenTree:
    """A text with a binary tree of sums; row k has its two children in rows 2k and 2k + 1."""

    def __init__(self, text: str, tokenizer_path: str, segments: np.ndarray | None = None):
        """``segments`` are those of a tree over the same text; if their characters don't add up, they are counted anew."""
        self.text, self.path, self.encoded_chars = text, tokenizer_path, 0
        known = segments is not None and len(segments) > 0 and segments[:, 0].sum() == len(text)
        self._build(segments if known else self._counted(text))

    def _build(self, segments: np.ndarray) -> None:
        self.width = 1 << (len(segments) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(segments)] = segments
        for row in range(self.width - 1, 0, -1):
            self.sums[row] = self.sums[2 * row] + self.sums[2 * row + 1]

    def _counted(self, text: str) -> np.ndarray:
        """The characters and tokens of each segment of ``text``."""
        cuts, at = [0], 0
        while (found := _CUT.search(text, at + SEGMENT_CHARS)) is not None:
            at = found.start()
            cuts.append(at)
        cuts.append(len(text))
        return np.array([(high - low, self._count(text[low:high])) for low, high in zip(cuts, cuts[1:], strict=False)])

    @property
    def segments(self) -> np.ndarray:
        """The characters and tokens of each segment, without those that edits emptied."""
        leaves = self.sums[self.width:]
        return leaves[leaves[:, 0] > 0]

    def _count(self, text: str) -> int:
        return len(encode_text(text, self.path, 4)) // 4

    @property
    def tokens(self) -> int:
        """The tokens of the whole text."""
        return int(self.sums[1, 1])

    def _segment(self, place: int) -> tuple[int, int]:
        """The row of the segment with the character at ``place`` (or the last one), and its first place."""
        row, start = 1, 0
        while row < self.width:
            row *= 2
            if place >= start + self.sums[row, 0] and self.sums[row + 1, 0]:
                start += int(self.sums[row, 0])
                row += 1
        return row, start

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``; places beyond the text are clipped."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        # The characters on both sides of each cut must stay as they are.
        first, low = self._segment(max(start - 1, 0))
        last, high = self._segment(end)
        high += int(self.sums[last, 0])
        self.text = self.text[:start] + text + self.text[end:]
        high += len(text) - (end - start)
        self.encoded_chars += high - low
        new = self._counted(self.text[low:high])
        if len(new) > last + 1 - first:
            self._build(np.concatenate([self.sums[self.width:first], new, self.sums[last + 1:]]))
            return
        self.sums[first:last + 1] = 0
        self.sums[first:first + len(new)] = new
        while first > 1:
            first, last = first // 2, last // 2
            rows = np.arange(first, last + 1)
            self.sums[rows] = self.sums[2 * rows] + self.sums[2 * rows + 1]


def recount(text: Column | str, edits: Column | str, tokenizer_path: str, segments: Column | str | None = None) -> Column:
    """Tokens of a text before and after ``edits`` (array of start, end, text), which apply one after the other.

    Places are code points in the text as earlier edits left it. The result also has the
    characters encoded for the edits, the edited text and its segments. Given back as
    ``segments`` with that text, they spare encoding it again; where they are null, the
    whole text is encoded. Null texts are empty, null edits none.
    """

    @arrow_udf(COUNTS)
    def counted(texts: pa.Array, edits: pa.Array, stored: pa.Array) -> pa.Array:
        out, sums = [], [np.empty((0, 2), np.int64)]
        for text, changes, known in zip(texts, edits, stored, strict=True):
            known = np.array([(x["chars"], x["tokens"]) for x in known.as_py()], np.int64).reshape(-1, 2) if known.is_valid else None
            tree = TokenTree(text.as_py() or "", tokenizer_path, known)
            before = tree.tokens
            for change in changes.as_py() or []:
                if change is not None:
                    tree.replace(change["start"] or 0, change["end"] or 0, change["text"] or "")
            out.append((before, tree.tokens, tree.encoded_chars, tree.text))
            sums.append(tree.segments)
        columns = list(zip(*out, strict=True)) or [(), (), (), ()]
        ends, rows = np.cumsum([len(x) for x in sums], dtype=np.int32), np.concatenate(sums).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["chars", "tokens"])
        return pa.StructArray.from_arrays(
            [*(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string()),
             pa.ListArray.from_arrays(pa.array(ends), pairs)],
            ["before", "after", "encoded_chars", "text", "segments"])

    return counted(text, edits, F.lit(None).cast(SEGMENTS) if segments is None else segments)
