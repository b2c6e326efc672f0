"""Autocomplete jobs over the stored request log, saves, export and picklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions.strings import ustrip
from pickwise.operators import as_of
from pickwise.operators import catalog as cat
from pickwise.operators import predict as pr
from pickwise.operators import requests as rq
from pickwise.operators import suggest as sg
from pickwise.operators import text as tx
from pickwise.operators.history import popular_pick_table as popular_table
from pickwise.plans import inputs
from pickwise.plans.store import StreamTables, VersionedTable
from pickwise.session import checkpoint_root, new_run_dir
from pickwise.sources.picklists import spread_over_cores
from pickwise.sources.tables import read_table

# Catalogs and fields that one copy of a shared list's model serves.
OWNERS_A_PART = 64


def request_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid autocomplete requests with a reason."""
    return rq.request_rejects(read_table(spark, base, "autocomplete_requests"))


def clean_context(spark: SparkSession, base: str) -> DataFrame:
    """Each valid request's form state reduced to integer context pairs."""
    return rq.clean_context(inputs.autocomplete_requests(spark, base))


def match_context(spark: SparkSession, base: str) -> DataFrame:
    """History rows of the requested field whose snapshot holds the whole context."""
    return pr.match_context(inputs.autocomplete_requests(spark, base), inputs.history(spark, base))


def context_pick(spark: SparkSession, base: str) -> DataFrame:
    """Per request: the best history row matching its context."""
    return pr.context_pick(inputs.autocomplete_requests(spark, base), inputs.history(spark, base))


def popular_pick(spark: SparkSession, base: str) -> DataFrame:
    """Per request: the user's most used value of the field."""
    return pr.popular_pick(inputs.autocomplete_requests(spark, base), inputs.history(spark, base))


def predict_value(spark: SparkSession, base: str) -> DataFrame:
    """Per valid request: contextual pick, else popular pick, else none."""
    return pr.predict_value(inputs.autocomplete_requests(spark, base), inputs.history(spark, base))


def match_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Picklist rows whose name contains each request's typed text."""
    return sg.match_candidates(inputs.autocomplete_requests(spark, base), inputs.catalog(spark, base))


def fit_idf(spark: SparkSession, base: str) -> DataFrame:
    """Character n-gram IDF of every picklist."""
    owners, lists = _lists_in_parts(inputs.catalog(spark, base))
    return _for_owners(tx.fit_idf(lists), owners)


def tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Unit TF-IDF vectors of every distinct lower-cased picklist name."""
    owners, lists = _lists_in_parts(inputs.catalog(spark, base))
    return _for_owners(tx.tfidf_vectors(lists, tx.fit_idf(lists)), owners)


def _lists_in_parts(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(owners, lists) as ``shared_lists`` gives them, with a copy of a list for each part of its owners.

    ``part`` of an owner is the ``entity`` of its copy. So what is worked out for a list that very many
    spaces share is handed to them by many tasks.
    """
    owners, lists = cat.shared_lists(catalog)
    parts = owners.groupBy("list_id").agg(F.ceil(F.count(F.lit(1)) / OWNERS_A_PART).alias("_parts"))
    owners = owners.join(parts, "list_id").select(
        "catalog_id", "entity", "list_id", F.pmod(F.xxhash64("catalog_id", "entity"), "_parts").cast("string").alias("part"))
    owners = owners.checkpoint(eager=True)
    copies = owners.select(F.col("list_id").alias("catalog_id"), F.col("part").alias("entity")).distinct()
    return owners, lists.drop("entity").join(copies, "catalog_id").checkpoint(eager=True)


def _typed(valid: DataFrame) -> DataFrame:
    return valid.filter(F.length("q") > 0).select(
        "request_id", F.col("space_key").alias("catalog_id"), F.col("entity_type").alias("entity"), "q")


def query_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Unit TF-IDF vector of each request's typed text over its picklist's vocabulary."""
    typed = _typed(inputs.autocomplete_requests(spark, base))
    vectors = tx.text_vectors(typed, tx.fit_idf(inputs.catalog(spark, base)))
    return typed.join(vectors, tx.LIST_KEY + ["q"]).select("request_id", "gram", "weight")


def score_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine of each typed text with each distinct candidate name."""
    valid = inputs.autocomplete_requests(spark, base)
    catalog = inputs.catalog(spark, base)
    idf = tx.fit_idf(catalog)
    cands = sg.group_candidates(valid.filter(F.length("q") > 0), catalog)
    scored = sg.score_candidates(cands, idf, tx.tfidf_vectors(catalog, idf)).select(
        *sg.GROUP, F.lower("name").alias("name_lc"), "score").distinct()
    typed = valid.filter(F.length("q") > 0).select("request_id", *sg.GROUP)
    return typed.join(scored, sg.GROUP).select("request_id", "name_lc", "score")


def train_text_models(spark: SparkSession, base: str) -> DataFrame:
    """The text model of every picklist, from a store that all runs of this cluster share.

    Lists are known by their content: each different list is fitted once, whoever loads it.
    """
    owners, lists = cat.shared_lists(inputs.catalog(spark, base))
    _, weights = train_models(spark, lists, f"{checkpoint_root(spark)}/text_models")
    return _for_owners(weights, owners)


def _for_owners(per_list: DataFrame, owners: DataFrame) -> DataFrame:
    """What was worked out for each different list, for each catalog and field that has it."""
    if "part" not in owners.columns:
        owners = owners.withColumn("part", F.lit(""))
    rows = per_list.withColumnsRenamed({"catalog_id": "list_id", "entity": "part"}).join(owners, ["list_id", "part"]).drop("list_id", "part")
    return rows.select(*tx.LIST_KEY, *(c for c in rows.columns if c not in tx.LIST_KEY))


def train_models(spark: SparkSession, lists: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Fit the ``lists`` that have no model below ``root`` yet; returns (idf, weights) of these lists.

    The tables of one fit are published together, so a list never counts as fitted without them.
    """
    store = StreamTables(spark, root)
    fitted, wanted = store.appended("fitted"), lists.select("catalog_id").distinct()
    todo = (wanted if fitted is None else wanted.join(fitted, "catalog_id", "left_anti")).checkpoint(eager=True)
    last = store.last_batch()
    if last is None or not todo.isEmpty():
        new = spread_over_cores(lists.join(todo, "catalog_id", "left_semi").checkpoint(eager=True), "catalog_id", "pos")
        idf = tx.fit_idf(new).checkpoint(eager=True)
        store.commit(0 if last is None else last + 1, fitted=todo, idf=idf, weights=tx.tfidf_vectors(new, idf))
    return tuple(store.appended(name).join(wanted, "catalog_id", "left_semi") for name in ("idf", "weights"))


def with_lists(valid: DataFrame, owners: DataFrame) -> DataFrame:
    """Requests with the list they ask for in place of their space and field; those without a list are left out."""
    owned = owners.select(F.col("catalog_id").alias("space_key"), F.col("entity").alias("entity_type"), "list_id")
    rows = valid.join(owned, ["space_key", "entity_type"])
    return rows.withColumns({"space_key": F.col("list_id"), "entity_type": F.lit("")}).drop("list_id")


def _fitted(lists: DataFrame, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(idf, weights) of those lists that some text was typed into."""
    used = typed.filter(F.length("q") > 0).select(F.col("space_key").alias("catalog_id")).distinct()
    used = spread_over_cores(lists.join(used, "catalog_id", "left_semi").checkpoint(eager=True), "catalog_id", "pos")
    idf = tx.fit_idf(used).checkpoint(eager=True)
    return idf, tx.tfidf_vectors(used, idf)


def answer(valid: DataFrame, picks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggestions for valid requests whose predicted values (request_id, item_id) are ``picks``."""
    with_picks = valid.select("request_id", *sg.GROUP).join(picks.select("request_id", F.col("item_id").alias("pick")), "request_id")
    idf = tx.fit_idf(catalog)
    return sg.autocomplete(with_picks, catalog, idf, tx.tfidf_vectors(catalog, idf))


def answered(spark: SparkSession, base: str, history: DataFrame | None = None) -> DataFrame:
    """Autocomplete suggestions for every valid stored request."""
    valid = inputs.autocomplete_requests(spark, base)
    history = inputs.history(spark, base) if history is None else history
    return answer(valid, pr.predict_value(valid, history), inputs.catalog(spark, base))


def as_of_autocomplete(spark: SparkSession, base: str) -> DataFrame:
    """Suggestions as each request got them at its time: only saves made before it count."""
    valid = inputs.autocomplete_requests(spark, base).withColumn("at", F.col("requested_at"))
    versions = as_of.history_versions(inputs.export_rows(spark, base), inputs.selections(spark, base)).checkpoint(eager=True)
    return answer(valid, as_of.predict_value_as_of(valid, versions), inputs.catalog(spark, base))


def did_you_mean(spark: SparkSession, base: str) -> DataFrame:
    """The most similar picklist rows for typed text that matches nothing."""
    owners, lists = cat.shared_lists(inputs.catalog(spark, base))
    asked = with_lists(inputs.autocomplete_requests(spark, base).select("request_id", *sg.GROUP), owners)
    return sg.did_you_mean(asked, lists, *_fitted(lists, sg.unmatched_texts(asked, lists)))


def autocomplete(spark: SparkSession, base: str) -> DataFrame:
    """Answer every stored autocomplete request; invalid ones go to a reject table."""
    rejects = VersionedTable(spark, new_run_dir(spark, "autocomplete") + "/rejects")
    rejects.write(rq.request_rejects(read_table(spark, base, "autocomplete_requests")))
    return answered(spark, base)


def rank_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Candidates ordered and formatted: pinned pick, similarity, picklist order."""
    return answered(spark, base)


def autocomplete_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The first ``k`` suggestions of each request."""
    return answered(spark, base).filter(F.col("rank") <= k)


def open_field_suggestions(spark: SparkSession, base: str, form_id: int = 1) -> DataFrame:
    """What each user sees on opening each field of an empty form, written for serving."""
    catalog = inputs.catalog(spark, base)
    popular = popular_table(inputs.history(spark, base)).filter(F.col("form_id") == form_id)
    lists = catalog.select(F.col("catalog_id").alias("space_key"), F.col("entity").alias("entity_type")).distinct()
    lists = lists.withColumn("_user", F.substring_index("space_key", "_", 1).try_cast("long"))
    with_pick = lists.join(
        popular.select(F.col("user_id").alias("_user"), F.col("entity").alias("entity_type"),
                       F.col("item_id").alias("pick")), ["_user", "entity_type"], "left")
    situations = sg.with_pick_key(with_pick.withColumn("q", F.lit(""))).select(*sg.PICK_KEY)
    scored = sg.group_candidates(situations.select(*sg.GROUP), catalog).withColumn("score", F.lit(0.0))
    ranked = sg.rank_situations(situations, scored, sg.PICK_KEY)
    out = ranked.select(F.col("space_key").alias("catalog_id"), F.col("entity_type").alias("entity"), "rank",
                        "item_id", "name", "display_text", "is_predicted")
    table = VersionedTable(spark, new_run_dir(spark, "open_field_suggestions") + "/serving")
    table.write(out)
    return table.read()


def inline_completion(spark: SparkSession, base: str) -> DataFrame:
    """Typed text completed from the first suggestion when that name starts with it."""
    valid = inputs.autocomplete_requests(spark, base).filter(F.length("query") > 0).select("request_id", "query")
    first = answered(spark, base).filter(F.col("rank") == 1).select("request_id", "name")
    completions = valid.join(first, "request_id").select(
        "request_id", sg.completed(F.col("query"), F.col("name")).alias("completion"))
    return completions.filter(F.col("completion").isNotNull())


def _fanout(valid: DataFrame, suggestions: DataFrame) -> DataFrame:
    counts = suggestions.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("is_predicted").cast("int")).alias("_pin"))
    return valid.select("request_id", "entity_type", "query").join(counts, "request_id", "left").select(
        "request_id", "entity_type",
        F.length(ustrip(F.col("query"))).alias("query_len"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        (F.coalesce("_pin", F.lit(0)) == 1).alias("pinned"),
    )


def suggestion_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Number of suggestions per valid request and whether one is pinned."""
    return _fanout(inputs.autocomplete_requests(spark, base), answered(spark, base))


def pin_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per requested field: requests, pinned answers, empty answers and empty typed lookups."""
    fan = _fanout(inputs.autocomplete_requests(spark, base), answered(spark, base))
    return fan.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("pinned").alias("pinned"),
        F.count_if(F.col("n") == 0).alias("empty"),
        F.count_if((F.col("n") == 0) & (F.col("query_len") > 0)).alias("empty_typed"),
    )


def context_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per requested field: how often the pick comes from context, popularity or nothing."""
    valid = inputs.autocomplete_requests(spark, base)
    picks = pr.predict_value(valid, inputs.history(spark, base))
    joined = valid.select("request_id", "entity_type", F.size("context").alias("_ctx")).join(picks, "request_id")
    return joined.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_ctx") > 0).alias("with_context"),
        F.count_if(F.col("source") == "context").alias("context"),
        F.count_if(F.col("source") == "popular").alias("popular"),
        F.count_if(F.col("source").isNull()).alias("none"),
    )


def approx_fanout_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of suggestions per request, per field."""
    fan = _fanout(inputs.autocomplete_requests(spark, base), answered(spark, base))
    return fan.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], 10000).alias("_q"),
    ).select("entity_type", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))
