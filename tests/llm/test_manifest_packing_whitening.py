"""Merkle manifests, packed sequences and whitened vectors against plain Python, on small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import merkle, packing
from pickwise.llm.whitening import whiten

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def manifest(spark, rows, folder):
    leaves = spark.createDataFrame(rows, "source string, doc_id long, digest string, proof_note string").repartition(3)
    merkle.write_manifest(leaves, folder)
    return merkle.read_proofs(spark, folder)


def test_every_proof_leads_to_the_root(spark, tmp_path):
    sizes = {None: 1, "": 2, "b": 31, "a": 9, "é": 4}
    rows = [(source, k, sha(str(source), str(k)), "kept") for source, size in sizes.items() for k in range(size)]
    rows.append(("b", 3, sha("b", "3"), "repeated"))
    trees = [[x[2] for x in sorted((r for r in rows if r[0] == s), key=lambda r: (r[1], r[2]))] for s in (None, "", "a", "b", "é")]
    expected = root_of([root_of(tree) for tree in trees])
    proofs = manifest(spark, rows, str(tmp_path / "small"))
    seen = proofs.select("source", "digest", "subroot", "root", merkle.folded(F.col("digest"), F.col("proof")).alias("folded"),
                         merkle.folded(F.lit(sha("forged")), F.col("proof")).alias("forged"), "proof_note").collect()
    assert len(seen) == len(rows) and {row["proof_note"] for row in seen} == {"kept", "repeated"}
    assert {(row["root"], row["folded"]) for row in seen} == {(expected, expected)}
    assert all(row["forged"] != expected for row in seen)
    assert {row["subroot"] for row in seen if row["source"] == "b"} == {root_of(trees[3])}


def test_a_tree_of_several_subtrees(spark, tmp_path):
    rows = [("one", k, sha(str(k)), None) for k in range(1500)]
    proofs = manifest(spark, rows, str(tmp_path / "large"))
    root = root_of([row[2] for row in rows])
    assert proofs.filter((merkle.folded(F.col("digest"), F.col("proof")) == root) & (F.col("root") == root)).count() == 1500
    # Leaves, one level of three nodes, and the root above them.
    assert sorted(x for x in os.listdir(tmp_path / "large" / "sources")) == ["level-00", "level-06", "level-12"]


def test_an_empty_manifest_proves_nothing(spark, tmp_path):
    assert manifest(spark, [], str(tmp_path / "none")).count() == 0


def test_records_with_shifted_values_differ(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)], "x string, y string")
    assert rows.select(merkle.record_digest(F.col("x"), F.col("y"))).distinct().count() == 4
    assert rows.select(merkle.record_digest(F.col("x"), F.col("y")).alias("d")).first()["d"] == sha("2:ab1:c")


def packed(spark, texts):
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, piece string")
    return packing.pack(docs, TOKENIZER, end_id=0, most=64)


def test_packed_pieces_hold_all_ids_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 40)
    rng = random.Random(1)
    odd = [None, "", " \x1c ", "ΑΣ Σας İx", "don't<|endoftext|>STOP 12ab&&", "é Ünï b\x1dc", "word " * 63, "word " * 64, "long " * 500]
    texts = odd + [" ".join(rng.choices(["ab", "the", "zürich", "x9", "&&"], k=rng.randint(1, 70))) for _ in range(200)]
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    rows, total, sequences = packed(spark, texts).collect(), 0, {}
    found = {(row["doc_id"], row["piece"]): row for row in rows}
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 64)):
            row, own = found.pop((k, piece)), ids[start:start + 64]
            assert (row["start"], row["length"], row["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes()))
    assert not found
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(sequences) <= 1.02 * total / 64 + 1
    assert packed(spark, []).count() == 0


def test_breeding_packs_better_than_fitting_once():
    lengths, rng = np.random.default_rng(1).integers(500, 800, 3000), np.random.default_rng(0)
    once = packing.best_fit(lengths, np.arange(len(lengths)), 2048, rng)
    assert sorted(piece for pieces in once for piece in pieces) == list(range(len(lengths)))
    best = packing.evolve(lengths, [], 2048, 5)[0]
    assert np.bincount(best, lengths).max() <= 2048
    assert best.max() + 1 < 0.99 * len(once)


def test_whitened_vectors_equal_a_plain_solution(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows = [(k, v, "clash") for k, v in enumerate(good + odd)] + [(0, good[0], "repeated")]
    out = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation string"), 4)
    x = np.floor(np.array([*good, good[0]]) * 64)
    centred, n = x - x.mean(axis=0), len(x)
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(variance))[:, ::-1]
    got = out.toPandas()
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for row in got.itertuples():
        assert abs(abs(row.whitened) - abs(expected[row.vec_id, row.component - 1])) < 1e-9
        assert abs(row.explained - variance[::-1][row.component - 1] / variance.sum()) < 1e-9
        assert row.deviation == ((n * x[row.vec_id] - x.sum(axis=0)) ** 2).sum()


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # The second entry never varies, so one component is left.
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).count() == 2
