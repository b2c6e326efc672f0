"""Value prediction from the selection history.

Autocomplete pins the user's likely value for a field: the habitual value in
the current form situation (the context), else the most used value of the
field. Remaining-field prediction takes one just-picked value and returns the
rest of the fullest remembered form that holds it.

Repeated questions are answered once: requests collapse to distinct
(user, form, field, context) or (user, form, trigger) keys before touching the
history, and answers are joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.operators.history import completeness
from pickwise.schemas import FORM_FIELDS


def habit_order() -> Column:
    """Ranking of history rows: count, then time (a null time first), then id; larger wins."""
    return F.struct("use_count", F.col("last_ts").isNull(), "last_ts", "behaviour_id")


def _snapshot_pairs(history: DataFrame, *extra: str) -> DataFrame:
    """One row per non-null (key, value) of each history row's snapshot."""
    pairs = history.select(*extra, F.explode("snapshot").alias("_key", "_value"))
    return pairs.filter(F.col("_value").isNotNull())


_CTX_KEY = ["user_id", "form_id", "entity_type", "_entries"]


def _contexts(valid_with_context: DataFrame) -> DataFrame:
    """Requests with a non-empty context, with the context as a sorted entry array."""
    return valid_with_context.filter(F.size("context") > 0).withColumn(
        "_entries", F.array_sort(F.map_entries("context"))
    )


def _context_matches(contexts: DataFrame, history: DataFrame) -> DataFrame:
    """History rows matching each distinct context: every pair present with an equal value.

    The join uses the context's first pair as an equi-key against exploded
    snapshot pairs; the remaining pairs are checked on the joined rows.
    """
    first = F.get(F.col("_entries"), 0)
    distinct = contexts.select(*_CTX_KEY).distinct().withColumn("_k0", first["key"]).withColumn(
        "_v0", first["value"])
    hist = _snapshot_pairs(
        history.withColumnRenamed("entity", "entity_type"),
        "user_id", "form_id", "entity_type", "item_id", "snapshot", "use_count", "last_ts", "behaviour_id",
    )
    cond = [
        distinct.user_id == hist.user_id,
        distinct.form_id == hist.form_id,
        distinct.entity_type == hist.entity_type,
        distinct._k0 == hist._key,
        distinct._v0 == hist._value,
        F.forall(distinct._entries,
                 lambda e: F.coalesce(F.try_element_at(hist.snapshot, e["key"]) == e["value"], F.lit(False))),
    ]
    joined = distinct.join(hist, cond, "inner")
    return joined.select(
        *[distinct[c] for c in _CTX_KEY], hist.item_id, hist.use_count, hist.last_ts, hist.behaviour_id
    )


def match_context(valid_with_context: DataFrame, history: DataFrame) -> DataFrame:
    """(request, history row) pairs whose snapshot contains the request's whole context."""
    contexts = _contexts(valid_with_context)
    matches = _context_matches(contexts, history)
    return contexts.select("request_id", *_CTX_KEY).join(matches, _CTX_KEY).select(
        "request_id", "item_id", "use_count", "last_ts", "behaviour_id"
    )


def context_pick(valid_with_context: DataFrame, history: DataFrame) -> DataFrame:
    """Per request with a matching row: the best match by count, time and id."""
    contexts = _contexts(valid_with_context)
    best = _context_matches(contexts, history).groupBy(*_CTX_KEY).agg(
        F.max_by("item_id", habit_order()).alias("item_id")
    )
    return contexts.select("request_id", *_CTX_KEY).join(best, _CTX_KEY).select("request_id", "item_id")


def popular_items(history: DataFrame) -> DataFrame:
    """Per (user, form, field): the value with the largest summed count, then latest time, then id.

    A field whose values all have null times ranks that null above any time.
    """
    per_item = history.groupBy("user_id", "form_id", "entity", "item_id").agg(
        F.sum("use_count").alias("_total"),
        F.max("last_ts").alias("_latest"),
        F.max("behaviour_id").alias("_top"),
    )
    order = F.struct("_total", F.col("_latest").isNull(), "_latest", "_top")
    return per_item.groupBy("user_id", "form_id", F.col("entity").alias("entity_type")).agg(
        F.max_by("item_id", order).alias("item_id")
    )


def popular_pick(valid: DataFrame, history: DataFrame) -> DataFrame:
    """Per request: the user's most used value of the field, whatever the context."""
    popular = popular_items(history)
    return valid.select("request_id", "user_id", "form_id", "entity_type").join(
        popular, ["user_id", "form_id", "entity_type"]
    ).select("request_id", "item_id")


def predict_value(valid_with_context: DataFrame, history: DataFrame) -> DataFrame:
    """Per valid request: the contextual pick, else the popular pick, else null, with its source."""
    ctx = context_pick(valid_with_context, history).withColumnRenamed("item_id", "_ctx_item")
    pop = popular_items(history).withColumnRenamed("item_id", "_pop_item")
    base = valid_with_context.select("request_id", "user_id", "form_id", "entity_type")
    joined = base.join(ctx, "request_id", "left").join(pop, ["user_id", "form_id", "entity_type"], "left")
    return joined.select(
        "request_id",
        F.coalesce("_ctx_item", "_pop_item").alias("item_id"),
        F.when(F.col("_ctx_item").isNotNull(), "context").when(F.col("_pop_item").isNotNull(), "popular")
        .alias("source"),
    )


# Remaining-field prediction -------------------------------------------------

_TRIGGER_KEY = ["user_id", "form_id", "trigger_datatype", "trigger_dataid"]


def normalize_triggers(requests: DataFrame) -> DataFrame:
    """Prediction requests with form_id defaulting to 1."""
    return requests.withColumn("form_id", F.coalesce("form_id", F.lit(1).cast("long")))


def _trigger_matches(triggers: DataFrame, history: DataFrame) -> DataFrame:
    distinct = triggers.select(*_TRIGGER_KEY).distinct()
    hist = _snapshot_pairs(
        history, "user_id", "form_id", "entity", "item_id", "snapshot", "use_count", "last_ts", "behaviour_id"
    )
    joined = distinct.join(
        hist,
        (distinct.user_id == hist.user_id) & (distinct.form_id == hist.form_id)
        & (distinct.trigger_datatype == hist._key) & (distinct.trigger_dataid == hist._value),
    )
    return joined.select(
        *[distinct[c] for c in _TRIGGER_KEY], "entity", "item_id", "snapshot",
        completeness(F.col("snapshot"), FORM_FIELDS).alias("completeness"),
        "use_count", "last_ts", "behaviour_id",
    )


def match_trigger(triggers: DataFrame, history: DataFrame) -> DataFrame:
    """(request, history row) pairs whose snapshot holds the trigger value under the trigger's name."""
    matches = _trigger_matches(triggers, history)
    return triggers.select("request_id", *_TRIGGER_KEY).join(matches, _TRIGGER_KEY).select(
        "request_id", "entity", "item_id", "completeness", "use_count", "last_ts", "behaviour_id"
    )


def _best_per_trigger(triggers: DataFrame, history: DataFrame) -> DataFrame:
    order = F.struct("completeness", "use_count", F.col("last_ts").isNull(), "last_ts", "behaviour_id")
    return _trigger_matches(triggers, history).groupBy(*_TRIGGER_KEY).agg(
        F.max_by(F.struct("entity", "item_id", "snapshot"), order).alias("_best")
    )


def best_snapshot(triggers: DataFrame, history: DataFrame) -> DataFrame:
    """Per request with a match: the fullest snapshot, then most used, most recent, newest id."""
    best = _best_per_trigger(triggers, history)
    return triggers.select("request_id", *_TRIGGER_KEY).join(best, _TRIGGER_KEY).select(
        "request_id", "_best.entity", "_best.item_id", "_best.snapshot"
    )


def first_names(catalog: DataFrame) -> DataFrame:
    """Per (catalog, field, id): the name of the first row (smallest pos) holding the id."""
    return catalog.groupBy("catalog_id", "entity", "item_id").agg(F.min_by("name", "pos").alias("name")).withColumn(
        "_entity_lc", F.lower("entity"))


def resolve_snapshot(best: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unpivot winning snapshots into named predictions.

    ``best`` carries request_id, space_key, trigger_datatype and snapshot.
    The trigger field (ignoring case) and null values are skipped; the field
    list is found ignoring case and ids it does not hold are dropped. Keys
    that differ only in case resolve to one field; the greatest key wins.
    """
    pairs = best.select("request_id", "space_key", "trigger_datatype", F.explode("snapshot").alias("_key", "_value"))
    pairs = pairs.filter(F.col("_value").isNotNull() & (F.lower("_key") != F.lower("trigger_datatype")))
    names = first_names(catalog)
    joined = pairs.join(
        names,
        (pairs.space_key == names.catalog_id) & (F.lower(pairs._key) == names._entity_lc)
        & (pairs._value == names.item_id),
    )
    return joined.groupBy("request_id", "entity").agg(
        F.max_by(F.struct("item_id", "name"), "_key").alias("_p")
    ).select("request_id", "entity", "_p.item_id", "_p.name")


def predict_remaining_fields(triggers: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predicted (field, id, name) rows for every prediction request, in one pass."""
    triggers = normalize_triggers(triggers)
    key = ["space_key", *_TRIGGER_KEY]
    distinct = triggers.select(*key).distinct()
    best = _best_per_trigger(distinct, history)
    resolved = resolve_snapshot(
        distinct.join(best, _TRIGGER_KEY).select(
            F.struct(*key).alias("request_id"),
            "space_key", "trigger_datatype", F.col("_best.snapshot").alias("snapshot"),
        ),
        catalog,
    )
    answers = resolved.select(
        *[F.col("request_id")[c].alias(c) for c in key], "entity", "item_id", "name"
    )
    return triggers.select("request_id", *key).join(answers, key).select("request_id", "entity", "item_id", "name")
