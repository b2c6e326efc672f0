"""Documents that contain benchmark items, by a size-partitioned MinHash containment search.

Items are partitioned by size. Each item's sketch holds its smallest shingle hashes, as
many as its partition needs so that no document can contain enough of the item and miss
them all. Documents that share a hash of a sketch are candidates; for them the shingles
themselves are counted. Long documents cost no more than their length, as only the short
items are sketched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.common import materialise, maybe_broadcast


def shingles(text: Column | str, width: int, of: Callable[[Column], Column] = lambda shingle: shingle) -> Column:
    """``of`` each run of ``width`` words of a text (an array); words are letters and digits in lower case.

    A text of fewer words has one run of all its words.
    """
    clean = F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]++", " ")))
    # The outer array binds the words to a variable; in the inner one they would be split again for each run.
    return F.flatten(F.transform(F.array(F.split(clean, " ")), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1))),
        lambda k: of(F.slice(words, k, width)))))


def benchmark_leaks(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of documents (doc_id, text) and items (item_id, text) that they contain.

    A document contains an item if it has at least ``percent``/100 of the item's distinct
    ``width``-word shingles, wherever they stand. An item of fewer words is one shingle, and
    must stand in the document as a whole. Returns doc_id, item_id, n_shared, n_shingles (of
    the item), containment; equal rows once. Null and wordless texts contain nothing and are
    contained in nothing. Other columns are ignored.
    """
    parts = items.select("item_id", F.explode(F.array_distinct(shingles("text", width))).alias("shingle"),
                         F.xxhash64("text").alias("item_text"))
    parts = parts.filter(F.array_join("shingle", "") != "")
    by_item = Window.partitionBy("item_id", "item_text")
    parts = materialise(parts.distinct().withColumn("hash", F.xxhash64("shingle")).withColumns({
        "n_shingles": F.count(F.lit(1)).over(by_item), "place": F.row_number().over(by_item.orderBy("hash", "shingle"))}))
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    sketches = parts.filter(F.col("place") <= largest - F.ceil(largest * percent / 100) + 1).select("hash").distinct()

    # Runs are as long as the items' shingles: at most ``width`` lengths, and mostly one.
    widths = sorted(row[0] for row in parts.select(F.size("shingle")).distinct().collect())

    def runs(of: Callable[[Column], Column] = lambda shingle: shingle) -> Column:
        return F.explode(F.concat(*(shingles("text", k, of) for k in widths or [width])))

    seen = docs.select("doc_id", runs(F.xxhash64).alias("hash"))
    hits = materialise(seen.join(maybe_broadcast(sketches, parts.count()), "hash", "left_semi").select("doc_id").distinct())
    hits = maybe_broadcast(hits.withColumnRenamed("doc_id", "hit"), hits.count())
    texts = docs.select("doc_id", "text").join(hits, F.col("doc_id").eqNullSafe(F.col("hit")), "left_semi")
    held = texts.select("doc_id", F.xxhash64("text").alias("doc_text"), runs().alias("shingle"))
    shared = held.join(maybe_broadcast(parts, parts.count()), "shingle").groupBy(
        "doc_id", "doc_text", "item_id", "item_text", "n_shingles").agg(F.countDistinct("shingle").alias("n_shared"))
    leaks = shared.filter(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    return leaks.select("doc_id", "item_id", "n_shared", "n_shingles",
                        (F.col("n_shared") / F.col("n_shingles")).alias("containment")).distinct()
