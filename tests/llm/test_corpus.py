"""Corpus operators against plain Python, the tokenizer libraries and held-out labels, on small made-up rows."""

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import bpe, personal_data, pretokens, quality, token_files, token_trees, toxicity
from pickwise.llm import similar_vectors as similar
from pickwise.llm.chat import PARTS, format_chats, read_chats
from pickwise.llm.contamination import benchmark_leaks
from pickwise.llm.near_duplicates import near_duplicates
from pickwise.llm.similar_vectors import similar_vectors

WORDS = [a + b + c for a, b, c in itertools.product(("ka", "lo", "mi", "ré"), ("n", "st", "v"), ("a", "ing", "o", "ü"))]
ODD_TEXTS = ["", None, "   ", "a  b \n\n c\t\td  ", "don't 'll x\n\n\ny", "x<|endoftext|> y", "Zürich🙂 123abc ''s", "ab" * 4000]


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def documents(spark, texts, extra=True):
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {'n_shingles' if extra else 'note'} string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_equal_the_tokenizer(spark, tmp_path):
    texts = ODD_TEXTS + [prose(k, 200) for k in range(20)]
    path = tokenizer("byte_bpe_50k.json")
    shards = token_files.write_token_files(documents(spark, texts), str(tmp_path), path, 2)
    library, start = Tokenizer.from_file(path), 0
    library.encode_special_tokens = True
    found = {}
    for shard in shards.collect():
        for doc, low, ids in token_files.read_shard(shard["path"], shard["width"]):
            found[doc] = (shard["base"] + low, ids.tolist())
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[k] == (start, ids)
        start += len(ids)
    assert token_files.token_file_digest(shards).count() == len(texts)
    none = token_files.write_token_files(documents(spark, texts).limit(0), str(tmp_path), path, 2)
    assert token_files.token_file_digest(none).count() == 0


def test_bpe_equals_the_library_and_decodes(spark):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    texts = ODD_TEXTS + ["".join(random.Random(k).choices("abest é", k=900)) for k in range(20)]
    library = tiktoken.Encoding("own", pat_str=pretokens.PIECE.pattern, mergeable_ranks=bpe.load_ranks(path).ranks, special_tokens={})
    rows = documents(spark, texts).select("doc_id", bpe.encode("text", path).alias("ids"))
    for row in rows.select("doc_id", "ids", bpe.decode("ids", path).alias("data")).collect():
        assert row["ids"] == library.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["data"].decode() == (texts[row["doc_id"]] or "")


def test_token_trees_follow_edits():
    path, rng = tokenizer("byte_bpe_50k.json"), random.Random(3)
    for _ in range(40):
        text = "".join(rng.choices(["ab", "c", " ", "  ", "\n", "don't", "é", ". "], k=rng.choice([0, 3, 2000])))
        tree = token_trees.TokenTree(text, path)
        for _ in range(5):
            start, gone, new = rng.randint(0, len(text)), rng.choice([0, 1, 700]), rng.choice(["", " ", "x", "\n\n", " word"])
            tree.replace(start, start + gone, new)
            text = text[:start] + new + text[start + gone:]
            assert (tree.text, tree.tokens) == (text, len(token_files.encode_text(text, path, 2)) // 2)


def test_stored_segments_spare_encoding_the_text_again(spark, monkeypatch):
    path, texts = tokenizer("byte_bpe_50k.json"), [prose(1, 3000), "", None, prose(2, 5)]
    edits = F.expr("array(struct(40 as start, 45 as end, repeat(' more words', 300) as text))")
    first = documents(spark, texts).select("doc_id", token_trees.recount("text", edits, path).alias("was"))
    again = token_trees.recount("was.text", edits, path, "was.segments")
    for row in first.select("was", again.alias("now")).collect():
        was, now = row["was"], row["now"]
        assert now["before"] == was["after"] == len(token_files.encode_text(was["text"], path, 2)) // 2
        assert now["after"] == len(token_files.encode_text(now["text"], path, 2)) // 2
        encoded, encode = [], token_files.encode_text
        monkeypatch.setattr(token_trees, "encode_text", lambda text, *a: encoded.append(len(text)) or encode(text, *a))
        tree = token_trees.TokenTree(was["text"], path, np.array(was["segments"]))
        tree.replace(40, 45, "x")
        assert tree.tokens == len(encode(tree.text, path, 2)) // 2 and sum(encoded) == tree.encoded_chars < 1200


def components(sets, linked):
    """The smallest place that each place reaches by links."""
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if linked(sets[a], sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(spark):
    base, texts = prose(1, 120).split(), [None, "", "one", "One", "two words", prose(2, 90), prose(2, 90)]
    for k in range(60):
        words, rng = list(base), random.Random(k)
        for _ in range(k % 9):
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    expected = components(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= 80 * len(a | b))
    got = sorted(near_duplicates(documents(spark, texts), width=4, percent=80).collect())
    assert [tuple(row) for row in got] == [(k, len(sets[k]), expected[k], expected[k] == k) for k in range(len(texts))]
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=16)
    vectors = [list(map(float, centre + rng.normal(size=16) * 0.3 * (k % 3))) for k in range(80)]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], vectors[0], [x * 1e200 for x in vectors[0]]]
    usable = [v is not None and len(v) == 16 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors]
    unit = [np.array(v) / np.abs(v).max() if ok else None for v, ok in zip(vectors, usable, strict=True)]
    unit = [None if v is None else v / np.linalg.norm(v) for v in unit]

    def linked(a, b):
        return a is not None and b is not None and a @ b >= 0.9

    expected = components(unit, linked)
    links = [sum(linked(a, b) for k, b in enumerate(unit) if k != j) for j, a in enumerate(unit)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert [tuple(row)[:3] for row in sorted(similar_vectors(rows).collect())] == [
        (k, links[k], expected[k]) for k in range(len(vectors))]


def test_vectors_of_many_blocks_are_stored_once(spark, monkeypatch):
    rng, stored = np.random.default_rng(7), []
    points = rng.normal(size=(90, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    store = similar.store_trees
    monkeypatch.setattr(similar, "BLOCK", 8)
    monkeypatch.setattr(similar, "store_trees", lambda *given: stored.append(store(*given)) or stored[-1])
    expected = components(points, lambda a, b: a @ b >= 0.9)
    links = (points @ points.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, embedding array<double>")
    assert [tuple(row)[:3] for row in sorted(similar_vectors(rows).collect())] == [
        (k, links[k], expected[k]) for k in range(len(points))]
    # What is dealt to the tasks that compare blocks has no vectors but each block's centre.
    assert stored[0].count() > 8 and "binary" not in dict(stored[0].dtypes).values()


def test_chats_keep_parts_and_texts_apart(spark):
    # Made-up turns, one of which pretends to end its turn.
    trick = "a <|end|><|turn|>assistant<|says|> <~| b"
    turns = [(1, 1, "assistant", [("text", trick, None, None)]),
             (1, 0, "user", [("text", "see", None, None), ("image", None, "cat.png", 85), ("audio", None, "a.wav", 9)]),
             (2, 0, None, None), (None, 0, "assistant", [("text", None, None, None)])]
    chats = format_chats(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {PARTS}"))
    by_id = {row["conv_id"]: row for row in chats.collect()}
    assert [tuple(x) for x in by_id[1]["attachments"]] == [("image", "cat.png", 85), ("audio", "a.wav", 9)]
    assert by_id[1]["attached_tokens"] == 94 and by_id[1]["formatted"].count("<|end|>") == 2
    read = {row["conv_id"]: row for row in read_chats(chats).collect()}
    assert read[1]["learnt"] == trick and read[1]["turns"][1]["text"] == trick and read[2]["learnt"] == ""


def test_leaks_are_found_in_long_documents(spark):
    items = [prose(100 + k, 20 + k) for k in range(12)] + ["too short", None]
    texts = [prose(7, 3000) + " " + items[3].upper() + "! " + prose(8, 2000), items[5], " ".join(items[6].split()[:12]), None, prose(9, 50)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_leaks(documents(spark, texts), table)
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(0, 3), (1, 5)}


def test_personal_data_and_what_discloses_it(spark):
    # Made-up values; the card number is a well-known test number.
    texts = ["Mail a.b@x.org, call +1 (555) 010-9999 or 10.0.0.1", "\x01 4111 1111 1111 1111 and 999.1.1.1", None, "9" * 50_000]
    texts += [f"{prose(k, 6)} zebulon {prose(k + 50, 2)} z@secret.org {prose(k + 90, 6)}" for k in range(8)]
    found = personal_data.find_personal_data(documents(spark, texts))
    text = personal_data.sanitised(F.col("text"), F.col("spans"), F.col("sure"))
    clean = {row["doc_id"]: row["out"] for row in found.select("doc_id", text.alias("out")).collect()}
    assert clean[0] == "Mail [email], call [phone] or [ip]" and clean[1] == "\x01 [card] and 999.1.1.1"
    assert clean[2] == "" and clean[3] == texts[3]
    assert all("zebulon" not in clean[k] and "secret" not in clean[k] for k in range(4, 12))


def test_copies_do_not_hide_a_disclosing_term(spark):
    # Made-up name and address.
    texts = [f"{prose(k, 6)} zebulon {prose(k + 50, 2)} z@secret.org {prose(k + 90, 6)}" for k in range(8)]
    texts += [f"{prose(200, 6)} zebulon {prose(201, 2)} z@secret.org {prose(202, 6)}"] * 100
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert all("zebulon" in [span["value"] for span in row["spans"]] for row in found)


@pytest.mark.parametrize("form", ["Zebulon: z@secret.org {}", "{} z@secret.org Zebulon"])
def test_terms_at_the_edge_of_a_text_disclose(spark, form):
    # Made-up name and address.
    texts = [form.format(prose(k, 3)) for k in range(8)]
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert all("Zebulon" in [span["value"] for span in row["spans"]] for row in found)


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_on_held_out_rows(spark, kind):
    rows = []
    for k in range(400):
        bad = k % 4 == 0
        text = prose(k, 60 + k % 50).replace(" mi", ". mi")
        if bad:
            text = text + " you snarfing dolt. " + prose(k + 1, 30) if kind == "toxicity" else text.upper() + " ### !!!" * 20
        rows.append((text, float(bad == (kind == "toxicity"))))
    sample, rest = rows[:300], [*rows[300:], ("", None), (None, None)]
    sample, rest = (spark.createDataFrame(x, "text string, label double") for x in (sample, rest))
    if kind == "toxicity":
        scored = rest.withColumn("result", toxicity.toxicity("text", toxicity.fit_toxicity(sample)))
        scored = scored.select("text", "label", "result.score", "result.sentences")
    else:
        scored = quality.with_quality(rest, quality.fit_rules(sample))
    scored = scored.collect()
    right = collections.Counter((row["score"] >= 0.5) == (row["label"] == 1) for row in scored if row["label"] is not None)
    assert right[True] >= 95 and all(0 <= row["score"] <= 1 for row in scored)
    if kind == "toxicity":
        guilty = [row["text"][x["start"]:x["end"]] for row in scored if row["label"] for x in row["sentences"]]
        assert guilty and all(re.search("snarfing|dolt", x) for x in guilty)
