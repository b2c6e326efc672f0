"""Character n-gram TF-IDF text model, one per picklist.

Each (catalog, field) list is its own corpus: every list row is a document,
grams are substrings of 2 to 5 code points of the lower-cased name with white
space runs collapsed, ``idf = ln((1 + N) / (1 + df)) + 1`` and vectors are
scaled to unit length. Scoring a typed text against names is a sparse dot
product: a join on the gram and a sum, under whole-stage codegen.

A name has dozens of grams, so names are dealt to tasks by their list before
grams are made. Counts, joins and norms stay within a list; no gram is moved
or stored on the way. A list comes from one response, so it fits a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.strings import normalize_for_grams, with_gram_rows

LIST_KEY = ["catalog_id", "entity"]

# List rows a task makes grams of; their sorted grams fit its memory.
ROWS_A_TASK = 10_000


def list_tasks(catalog: DataFrame) -> int:
    """The number of tasks that the lists of ``catalog`` are dealt to.

    A join moves the grams of a list after all if they lie in fewer partitions than shuffles make.
    """
    spark = catalog.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")),
               -(-catalog.count() // ROWS_A_TASK))


def fit_idf(catalog: DataFrame, min_n: int = 2, max_n: int = 5) -> DataFrame:
    """(catalog_id, entity, gram, idf) for every gram occurring in a list."""
    docs = catalog.select(*LIST_KEY, "pos", "name").repartition(list_tasks(catalog), *LIST_KEY).select(
        *LIST_KEY, "pos", normalize_for_grams(F.col("name")).alias("_text"))
    sizes = docs.groupBy(*LIST_KEY).agg(F.count(F.lit(1)).alias("_n"))
    # A document counts once per gram however often the gram occurs in it.
    per_doc = with_gram_rows(docs, "_text", min_n, max_n).select(*LIST_KEY, "pos", "gram").distinct()
    df = per_doc.groupBy(*LIST_KEY, "gram").agg(F.count(F.lit(1)).alias("_df"))
    return df.join(sizes.hint("merge"), LIST_KEY).select(
        *LIST_KEY, "gram", (F.log((1 + F.col("_n")) / (1 + F.col("_df"))) + 1).alias("idf")
    )


def _unit_vectors(texts: DataFrame, key: list[str], text_col: str, idf: DataFrame,
                  min_n: int, max_n: int) -> DataFrame:
    """Unit TF-IDF vectors of distinct texts; grams outside the vocabulary are dropped."""
    normalized = texts.select(*key, normalize_for_grams(F.col(text_col)).alias("_text"))
    grams = with_gram_rows(normalized, "_text", min_n, max_n).select(*key, "gram")
    tf = grams.groupBy(*key, "gram").agg(F.count(F.lit(1)).alias("_tf"))
    # Without the hint, a vocabulary that is compact where it is stored would be broadcast.
    weighted = tf.join(idf.hint("merge"), LIST_KEY + ["gram"]).select(*key, "gram", (F.col("_tf") * F.col("idf")).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*key)))
    return weighted.select(*key, "gram", (F.col("_w") / norm).alias("weight"))


def tfidf_vectors(catalog: DataFrame, idf: DataFrame, min_n: int = 2, max_n: int = 5) -> DataFrame:
    """(catalog_id, entity, name_lc, gram, weight): one unit vector per distinct lower-cased name."""
    names = catalog.select(*LIST_KEY, F.lower("name").alias("name_lc")).repartition(list_tasks(catalog), *LIST_KEY).distinct()
    return _unit_vectors(names, LIST_KEY + ["name_lc"], "name_lc", idf, min_n, max_n)


def text_vectors(texts: DataFrame, idf: DataFrame, min_n: int = 2, max_n: int = 5) -> DataFrame:
    """Unit vectors of distinct typed texts ``(catalog_id, entity, q)`` over their list's vocabulary."""
    distinct = texts.select(*LIST_KEY, "q").filter(F.length("q") > 0).distinct()
    return _unit_vectors(distinct, LIST_KEY + ["q"], "q", idf, min_n, max_n)


def score_texts(pairs: DataFrame, text_vecs: DataFrame, name_vecs: DataFrame) -> DataFrame:
    """Cosine of each (catalog_id, entity, q, name_lc) pair; pairs without shared grams score 0.

    Only the given pairs are scored. They are joined to the text's grams first, which are
    few, then to the name's on (list, name, gram).
    """
    pairs = pairs.select(*LIST_KEY, "q", "name_lc").distinct()
    text_side = pairs.join(text_vecs.withColumnRenamed("weight", "_qw").hint("merge"), LIST_KEY + ["q"])
    name_side = name_vecs.withColumnRenamed("weight", "_nw").hint("merge")
    dots = text_side.join(name_side, LIST_KEY + ["name_lc", "gram"]).groupBy(
        *LIST_KEY, "q", "name_lc").agg(F.sum(F.col("_nw") * F.col("_qw")).alias("_dot"))
    return pairs.join(dots, LIST_KEY + ["q", "name_lc"], "left").select(
        *LIST_KEY, "q", "name_lc", F.coalesce("_dot", F.lit(0.0)).alias("score")
    )
