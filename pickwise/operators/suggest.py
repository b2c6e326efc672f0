"""Autocomplete: candidates, similarity, the pinned pick and the ranked list.

Answers depend on the request only through (space, field, typed text) and
the predicted pick, so lists are ranked once per distinct
(space, field, text, pick). Requests and candidates are dealt to tasks by
(space, field, text), hot ones to several; there lists are ranked and joined
to their requests, so the ranked rows, which are many, never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.skew import salted, salted_join
from pickwise.operators.text import score_texts, text_vectors
from pickwise.schemas import SUGGESTION_COLUMNS

GROUP = ["space_key", "entity_type", "q"]


def _catalog_as_lists(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("catalog_id").alias("space_key"), F.col("entity").alias("entity_type"), "pos", "item_id", "name"
    )


def group_candidates(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct (space, field, text): list rows whose lower-cased name contains the text."""
    groups = valid.select(*GROUP).distinct()
    lists = _catalog_as_lists(catalog)
    return groups.join(lists, ["space_key", "entity_type"]).filter(
        F.lower(F.col("name")).contains(F.col("q"))
    ).select(*GROUP, "pos", "item_id", "name")


def match_candidates(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, pos, item_id, name) for every candidate of every valid request."""
    cands = group_candidates(valid, catalog)
    joined = salted_join(valid.select("request_id", *GROUP), cands, GROUP, "request_id")
    return joined.select("request_id", "pos", "item_id", "name")


def score_candidates(cands: DataFrame, idf: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """Add ``score``: cosine of the typed text and the name, 0 for empty text.

    Empty text has whole lists as candidates; these stay out of the joins with scores.
    """
    lists = cands.select(F.col("space_key").alias("catalog_id"), F.col("entity_type").alias("entity"), "q",
                         "pos", "item_id", "name", F.lower("name").alias("name_lc"))
    typed = lists.filter(F.length("q") > 0)
    scores = score_texts(typed, text_vectors(typed, idf), name_vectors)
    scored = typed.join(scores, ["catalog_id", "entity", "q", "name_lc"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    scored = scored.unionByName(lists.filter(F.length("q") == 0).withColumn("score", F.lit(0.0)))
    return scored.select(
        F.col("catalog_id").alias("space_key"), F.col("entity").alias("entity_type"), "q", "pos", "item_id", "name", "score")


def rank_situations(situations: DataFrame, scored: DataFrame, key: list[str]) -> DataFrame:
    """Rank the candidates of each situation (a list, a typed text and a pick).

    ``situations`` has ``key``: the GROUP columns, ``_has_pick``, ``_pick`` and
    ``_salt`` if the candidates have it. The pick's candidate with the largest pos
    is pinned at rank 1 and its other rows are dropped; the rest follow by
    score (rounded to 9 decimals) descending, then pos. A pick that no
    candidate holds pins nothing. Each situation holds one list at most, so
    the windows stay small.
    """
    rows = situations.join(scored, [c for c in key if c in scored.columns])
    is_pick = F.col("_has_pick") & (F.col("item_id") == F.col("_pick"))
    per_situation = Window.partitionBy(*key)
    rows = rows.withColumn("is_predicted", is_pick).withColumn(
        "_pin_pos", F.max(F.when(is_pick, F.col("pos"))).over(per_situation))
    rows = rows.filter(~F.col("is_predicted") | (F.col("pos") == F.col("_pin_pos")))
    order = per_situation.orderBy(F.col("is_predicted").desc(), F.round("score", 9).desc(), F.col("pos").asc())
    return rows.select(
        *key,
        F.row_number().over(order).cast("int").alias("rank"),
        "item_id",
        F.lit(None).cast("string").alias("code"),
        "name",
        F.concat(F.col("item_id").cast("string"), F.lit(". "), F.col("name")).alias("display_text"),
        "is_predicted",
    )


def with_pick_key(picks: DataFrame) -> DataFrame:
    return picks.withColumn("_has_pick", F.col("pick").isNotNull()).withColumn(
        "_pick", F.coalesce("pick", F.lit(0).cast("long")))


PICK_KEY = GROUP + ["_has_pick", "_pick"]


def rank_suggestions(picks: DataFrame, scored: DataFrame) -> DataFrame:
    """Ranked, formatted suggestions per request.

    ``picks``: request_id, space_key, entity_type, q and ``pick`` (null for
    none). ``scored``: per (space, field, text) candidate rows with a score.
    Lists are ranked once per distinct (space, field, text, pick) and joined
    back to the requests.
    """
    keyed = with_pick_key(picks).select("request_id", *PICK_KEY)
    keyed, scored = salted(keyed, scored, GROUP, "request_id")
    key = [*PICK_KEY, "_salt"]
    ranked = rank_situations(keyed.select(*key).distinct(), scored, key)
    return keyed.join(ranked, key).select(*SUGGESTION_COLUMNS)


def autocomplete(valid_with_picks: DataFrame, catalog: DataFrame, idf: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """Full ranked suggestions for valid requests that carry their ``pick``."""
    cands = group_candidates(valid_with_picks, catalog)
    scored = score_candidates(cands, idf, name_vectors)
    return rank_suggestions(valid_with_picks, scored)


def completed(query: Column, name: Column) -> Column:
    """Typed text followed by the rest of a name that starts with it ignoring case; null for other names."""
    n = F.length(query)
    return F.when(F.lower(name).startswith(F.lower(query)), F.concat(query, name.substr(n + 1, F.length(name))))


def did_you_mean(valid: DataFrame, catalog: DataFrame, idf: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """Similar list rows for typed text that no name contains: request_id, rank, item_id, name, score.

    ``idf`` and ``name_vectors`` must cover the lists that such text was typed into. Names are
    found through the grams they share with the text, so a list is never read as a whole.
    """
    typed = unmatched_texts(valid, catalog)
    texts = typed.select(F.col("space_key").alias("catalog_id"), F.col("entity_type").alias("entity"), "q")
    dots = text_vectors(texts, idf).withColumnRenamed("weight", "_typed").join(name_vectors, ["catalog_id", "entity", "gram"]).groupBy(
        "catalog_id", "entity", "q", "name_lc").agg(F.round(F.sum(F.col("_typed") * F.col("weight")), 9).alias("score"))
    rows = dots.filter("score > 0").join(catalog.withColumn("name_lc", F.lower("name")), ["catalog_id", "entity", "name_lc"])
    order = Window.partitionBy("catalog_id", "entity", "q").orderBy(F.desc("score"), "pos")
    ranked = rows.select(F.col("catalog_id").alias("space_key"), F.col("entity").alias("entity_type"), "q",
                         F.row_number().over(order).alias("rank"), "item_id", "name", "score")
    return valid.select("request_id", *GROUP).join(ranked, GROUP).select("request_id", "rank", "item_id", "name", "score")


def unmatched_texts(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct (space, field, text) whose text isn't empty and that no name of the list contains."""
    typed = valid.filter(F.length("q") > 0).select(*GROUP).distinct()
    return typed.join(group_candidates(typed, catalog).select(*GROUP).distinct(), GROUP, "left_anti")
