"""Packing documents into training sequences of fixed length with a grouping genetic algorithm.

Documents are cut only if they are longer than a sequence. The pieces are dealt to shards of
bounded size. Several islands pack each shard: an island keeps a few packings and breeds new
ones. A child takes over whole well-filled sequences of one parent; in the other parent the
sequences that hold the same pieces are dissolved, and what they held besides is fitted anew
as tightly as possible. Now and then each island's best packing moves to its neighbour. In the end
all sequences of a shard are full but for a remainder, and the remainders are packed again
together.
"""

from __future__ import annotations

import functools
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pickwise.llm.common import materialise
from pickwise.llm.pretokens import WHITE_SPACE, UnitMemory, by_pieces

# Pieces that one task packs together, packings of an island, and how often and how long islands evolve.
SHARD, ISLANDS, POPULATION, EPOCHS, CHILDREN = 8192, 3, 4, 2, 40

# Combinations of pieces that are tried for a sequence.
TRIES = 6

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"

# What str.split() takes for white space though tokenizers don't.
_CONTROLS = "\x1c\x1d\x1e\x1f"
_UNIT = re.compile(f"[^{WHITE_SPACE}]+")

# The pieces that this kind of tokenizer encodes one by one, after lower-casing.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


@functools.cache
def _memory(tokenizer_path: str) -> UnitMemory:
    """unit without white space -> its ids as the bytes of 32-bit integers."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenize, ids = tokenizer.model.tokenize, [k.to_bytes(4, "little") for k in range(tokenizer.get_vocab_size())]
    mapped = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def encode(piece: str) -> bytes:
        tokens = tokenize(piece if piece.isascii() and piece.isprintable() else mapped(piece)[0][0])
        return b"".join([ids[token.id] for token in tokens])

    return by_pieces(encode, b"".join, _PIECE)


def encode_words(text: str, tokenizer_path: str) -> bytes:
    """The ids of ``text`` by a tokenizer that ignores case and drops white space; special tokens are ordinary text."""
    text = unicodedata.normalize("NFC", text)
    # Letter by letter a final sigma is a sigma like any other.
    text = "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()
    units = _UNIT.findall(text) if any(x in text for x in _CONTROLS) else text.split()
    return b"".join(map(_memory(tokenizer_path).__getitem__, units))


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, most: int) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text), each of ``most`` tokens but a document's last one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, width = end_id.to_bytes(4, "little"), 4 * most
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode_words(text.as_py() or "", tokenizer_path) + end
                for k, low in enumerate(range(0, len(ids), width)):
                    piece = ids[low:low + width]
                    found.append((doc, k, k * most, len(piece) // 4, zlib.crc32(piece)))
            columns = list(zip(*found, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, PIECES)


def best_fit(lengths: np.ndarray, waiting: np.ndarray, most: int, rng: np.random.Generator) -> list[list[int]]:
    """Pack the pieces ``waiting`` by themselves: each sequence gets the longest piece left and what fits best beside it.

    What fits best is the tightest of a few combinations: the first takes the longest piece
    that fits again and again, the others start with one of random length.
    """
    left: list[list[int]] = [[] for _ in range(most + 1)]
    for piece, length in zip(waiting.tolist(), lengths[waiting].tolist(), strict=True):
        left[length].append(piece)
    # Bit n is set if a piece of n tokens is left.
    there, bins, guesses, used = sum(1 << n for n, x in enumerate(left) if x), [], iter(()), [0] * (most + 1)
    while there:
        room, tightest = most - there.bit_length() + 1, None
        used[most - room] = 1
        for attempt in range(TRIES):
            rest, chosen, limit = room, [], room
            if attempt:
                if (guess := next(guesses, None)) is None:
                    guesses = iter(rng.random(4096).tolist())
                    guess = next(guesses)
                limit = int(guess * room) + 1
            while rest:
                fits = there & ((2 << min(rest, limit)) - 1)
                while fits and used[length := fits.bit_length() - 1] >= len(left[length]):
                    fits ^= 1 << length
                if not fits:
                    if limit >= rest:
                        break
                    limit = rest
                    continue
                used[length] += 1
                chosen.append(length)
                rest -= length
                limit = rest
            for length in chosen:
                used[length] -= 1
            if tightest is None or rest < tightest[0]:
                tightest = rest, chosen
            if not rest:
                break
        used[most - room] = 0
        bins.append([])
        for length in (most - room, *tightest[1]):
            bins[-1].append(left[length].pop())
            if not left[length]:
                there ^= 1 << length
    return bins


def fitness(lengths: np.ndarray, bins: np.ndarray) -> float:
    """Few sequences are good, and of as many, those whose free room lies together."""
    fills = np.bincount(bins, lengths)
    return float((fills**2).sum() / (fills.sum() ** 2 or 1) - len(fills))


def _child(lengths: np.ndarray, a: np.ndarray, b: np.ndarray, most: int, rng: np.random.Generator) -> np.ndarray:
    """The well-filled sequences of ``b``, those of ``a`` without pieces that these hold, and all other pieces fitted anew."""
    rooms_a, rooms_b = most - np.bincount(a, lengths), most - np.bincount(b, lengths)
    # How well is well enough varies, so that sometimes more pieces move.
    limit = np.quantile(rooms_b, rng.uniform(0.3, 1.0))
    injected = (rooms_b <= limit)[b]
    loose = rooms_a > np.quantile(rooms_a, rng.uniform(0.3, 1.0))
    loose[a[injected]] = True
    displaced = loose[a] & ~injected
    child = np.where(injected, len(rooms_a) + b, a)
    for k, pieces in enumerate(best_fit(lengths, np.flatnonzero(displaced), most, rng)):
        child[pieces] = len(rooms_a) + len(rooms_b) + k
    return np.unique(child, return_inverse=True)[1].astype(np.int32)


def evolve(lengths: np.ndarray, population: list[np.ndarray], most: int, seed: int) -> list[np.ndarray]:
    """Breed packings of some pieces (a sequence number for each); the best comes first. Missing packings are made."""
    rng, population = np.random.default_rng(seed), list(population)
    while len(population) < POPULATION:
        bins = np.zeros(len(lengths), np.int32)
        for k, pieces in enumerate(best_fit(lengths, np.arange(len(lengths)), most, rng)):
            bins[pieces] = k
        population.append(bins)
    scores = [fitness(lengths, bins) for bins in population]
    for _ in range(CHILDREN):
        a, b = rng.choice(len(population), 2, replace=False)
        child = _child(lengths, population[a], population[b], most, rng)
        score, worst = fitness(lengths, child), int(np.argmin(scores))
        if score > scores[worst]:
            population[worst], scores[worst] = child, score
    return [population[k] for k in np.argsort(scores)[::-1]]


def _packed(pieces: DataFrame, shards: int, most: int) -> DataFrame:
    """``pieces`` (number, length) with ``shard`` and ``bin`` (0 is the emptiest of a shard)."""

    @arrow_udf("array<array<int>>")
    def evolved(lengths: pa.Array, populations: pa.Array, seeds: pa.Array) -> pa.Array:
        out = []
        for row, population, seed in zip(lengths, populations, seeds, strict=True):
            known = [x.values.to_numpy() for x in population]
            out.append(evolve(row.values.to_numpy(), known, most, seed.as_py() & 0xFFFFFFFF))
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    @arrow_udf("struct<bins: array<int>, fitness: double>")
    def judged(lengths: pa.Array, bins: pa.Array) -> pa.Array:
        """The sequences numbered from the emptiest, and their fitness."""
        out = []
        for row, packing in zip(lengths, bins, strict=True):
            row, packing = row.values.to_numpy(), packing.values.to_numpy()
            place = np.argsort(np.argsort(np.bincount(packing, row), kind="stable"))
            out.append({"bins": place[packing], "fitness": fitness(row, packing)})
        return pa.array(out, pa.struct([("bins", pa.list_(pa.int32())), ("fitness", pa.float64())]))

    dealt = pieces.select(F.pmod(F.xxhash64("number"), F.lit(shards)).alias("shard"), "number", "length")
    dealt = materialise(dealt.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("number", "length"))).alias("pieces")))
    worlds = dealt.select("shard", "pieces.length", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                          F.array().cast("array<array<int>>").alias("population"))
    for epoch in range(EPOCHS):
        seed = F.hash("shard", "island", F.lit(epoch))
        worlds = materialise(worlds.repartition("shard", "island").select(
            "shard", "island", "length", evolved("length", "population", seed).alias("population")))
        # The best packing of each island moves to the next one; the worst there makes room.
        best = worlds.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.get("population", 0).alias("_elite"))
        worlds = worlds.join(best, ["shard", "island"]).withColumn(
            "population", F.concat(F.array("_elite"), F.slice("population", 1, POPULATION - 1))).drop("_elite")
    last = worlds.select("shard", judged("length", F.get("population", 0)).alias("found"))
    last = last.groupBy("shard").agg(F.max_by("found.bins", "found.fitness").alias("bins"))
    both = dealt.join(last, "shard").select("shard", F.explode(F.arrays_zip("pieces.number", "bins")).alias("of"))
    return both.select("shard", F.col("of.number").alias("number"), F.col("of.bins").alias("bin"))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, most: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into as few sequences of at most ``most`` tokens as possible.

    Returns a row for each piece: doc_id, piece (from 0), start (tokens of its document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit integers), sequence_id and offset
    (its place in the sequence; there are no gaps). ``end_id`` ends each document, so null and
    empty texts are one token long. Repeated rows are packed as often as they occur. Other
    columns are ignored.
    """
    pieces = materialise(cut_pieces(docs, tokenizer_path, end_id, most).withColumn("number", F.monotonically_increasing_id()))
    waiting = pieces.filter(F.col("length") < most).select("number", "length")
    placed = pieces.filter(F.col("length") == most).select("number", (-1 - F.col("number")).alias("sequence_id"))
    level, count = 0, waiting.count()
    while count:
        shards = -(-count // SHARD)
        packed = materialise(_packed(waiting, shards, most))
        # What the emptiest sequences of several shards hold is packed again.
        again = packed.filter("bin = 0") if shards > 1 else packed.limit(0)
        kept = packed.filter("bin > 0") if shards > 1 else packed
        name = F.lit(level).cast("long") * (1 << 58) + F.col("shard") * (1 << 16) + F.col("bin")
        placed = placed.union(kept.select("number", name.alias("sequence_id")))
        waiting = materialise(waiting.join(again.select("number"), "number", "left_semi"))
        level, count = level + 1, waiting.count()
    before = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.join(placed, "number").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("number")
