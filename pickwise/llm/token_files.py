"""Token ids of a corpus as flat binary files that readers map into memory.

A corpus becomes shards in ascending document order. Each shard has three files:

- ``.bin``: the ids of all its documents, end to end, as little-endian unsigned
  integers, 16 bits wide if the vocabulary allows it and 32 otherwise;
- ``.idx``: the position of each document's first id in the shard and the number
  of all ids, as little-endian signed 64-bit integers;
- ``.doc``: the document ids, in the same format; NO_ID stands for null.

A small table of shards holds their paths and how many ids all earlier shards have.
A shard is named after the attempt that wrote it and counts only if that attempt's
row reached the table, so retried and speculative tasks leave files that nobody reads.
The folder must be one that the executors share.
"""

from __future__ import annotations

import functools
import io
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pickwise.llm.common import materialise
from pickwise.llm.pretokens import UNIT, UnitMemory, by_pieces

NO_ID = -(1 << 63)
SHARDS = "part int, path string, width int, docs long, tokens long"


@functools.cache
def _memory(tokenizer_path: str, width: int) -> UnitMemory:
    """unit -> its ids as bytes; special tokens in a text are ordinary characters."""
    tokenize = Tokenizer.from_file(tokenizer_path).model.tokenize
    mapped = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # The model takes a character for each byte; ASCII letters stand for themselves.
    space = mapped(" ")[0][0]

    def encode(piece: str) -> bytes:
        plain = piece[0] == " " and piece[1:].isascii() and piece[1:].isalpha()
        tokens = tokenize(space + piece[1:] if plain else mapped(piece)[0][0])
        return b"".join([token.id.to_bytes(width, "little") for token in tokens])

    return by_pieces(encode, b"".join)


def encode_text(text: str, tokenizer_path: str, width: int) -> bytes:
    """The ids of ``text`` as the tokenizer library gives them, in the format of a shard."""
    return b"".join(map(_memory(tokenizer_path, width).__getitem__, UNIT.findall(text)))


def _target(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards below ``folder`` and return the table of shards.

    Columns: part, path (without suffix), width, docs, tokens, base (ids in all earlier
    shards). Null text is empty; each document ends with ``end_id``. Rows with one doc_id
    are all written, ordered by text; null ids come first. Other columns are ignored.
    """
    width = 2 if max(end_id, Tokenizer.from_file(tokenizer_path).get_vocab_size()) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end = TaskContext.get().partitionId(), end_id.to_bytes(width, "little")
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}"
        store, target = _target(path)
        sizes, ids = [np.zeros(1, np.int64)], []
        with store.open_output_stream(f"{target}.bin") as out:
            for batch in batches:
                ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
                size = np.zeros(len(ids[-1]), np.int64)
                for k, text in enumerate(batch["text"]):
                    encoded = encode_text(text.as_py() or "", tokenizer_path, width)
                    out.write(encoded)
                    out.write(end)
                    size[k] = len(encoded) // width + 1
                sizes.append(size)
        places = np.cumsum(np.concatenate(sizes))
        for suffix, values in (("idx", places), ("doc", np.concatenate([np.zeros(0, np.int64), *ids]))):
            with store.open_output_stream(f"{target}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        row = [part], [path], [width], [len(places) - 1], [int(places[-1])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()),
                                            strict=True)], ["part", "path", "width", "docs", "tokens"])

    store, target = _target(folder)
    store.create_dir(target, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    shards = materialise(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, SHARDS))
    # One row a shard, so the window over all of them stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The numbers of a file: mapped into memory where the folder is a mounted one, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(io.BytesIO(file.read()).getbuffer(), kind)


def read_shard(path: str, width: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document id, position of its first id, its ids) for each document of a shard."""
    store, target = _target(path)
    ids, places = _mapped(store, f"{target}.bin", f"<u{width}"), _mapped(store, f"{target}.idx", "<i8")
    for doc, low, high in zip(_mapped(store, f"{target}.doc", "<i8").tolist(), places[:-1].tolist(),
                              places[1:].tolist(), strict=True):
        yield doc, low, ids[low:high]


def token_file_digest(shards: DataFrame) -> DataFrame:
    """Read all shards back: doc_id, start (ids before the document), n_tokens, ids_crc32 (of 32-bit ids)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                rows = [(None if doc == NO_ID else doc, shard["base"] + low, len(ids), zlib.crc32(ids.astype("<u4")))
                        for doc, low, ids in read_shard(shard["path"], shard["width"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], pa.int64()) for k in range(4)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A task for each shard; a number that is given is not lowered by adaptive execution.
    shards = shards.select("part", "path", "width", "base").repartition(max(1, shards.count()))
    return shards.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
