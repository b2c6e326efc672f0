"""Remembered values whose id has left the user's picklists, and their repair by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.strings import ustrip
from pickwise.operators.history import compact_history
from pickwise.schemas import HISTORY_COLUMNS, SNAPSHOT


def user_items(catalog: DataFrame) -> DataFrame:
    """Picklist items by the user who owns the space: a space's id starts with the user's."""
    return catalog.select(F.substring_index("catalog_id", "_", 1).alias("_owner"), "entity", "item_id", "name")


def stale_rows(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """History rows, with ``_owner``, whose value is in none of the user's picklists of that field."""
    items = user_items(catalog).select("_owner", "entity", "item_id").distinct()
    return history.withColumn("_owner", F.col("user_id").cast("string")).join(items, ["_owner", "entity", "item_id"], "left_anti")


def renamed_ids(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """(user_id, form_id, entity, item_id, new_id) of stale values whose label names exactly one item of the field now."""
    named = user_items(catalog).groupBy("_owner", "entity", F.col("name").alias("_label")).agg(
        F.min("item_id").alias("new_id"), F.max("item_id").alias("_other")).filter(F.col("new_id") == F.col("_other"))
    stale = stale_rows(history, catalog).withColumn("_label", ustrip(F.col("label"))).filter(F.length("_label") > 0)
    return stale.join(named, ["_owner", "entity", "_label"]).select("user_id", "form_id", "entity", "item_id", "new_id")


def repair_history(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace stale ids by those of the items that now bear their name, in rows and in all snapshots of the same form.

    Rows that come to mean the same value become one: counts add up, the latest row gives the
    label, snapshot and time, the smallest ``behaviour_id`` stays. Other stale rows are kept as they are.
    """
    renamed = renamed_ids(history, catalog).checkpoint(eager=True)
    keys = ["user_id", "form_id", "entity", "item_id"]
    held = history.select("behaviour_id", "user_id", "form_id", F.explode("snapshot").alias("entity", "item_id"))
    # A row has as many changes as its snapshot has fields, at most.
    changes = held.join(renamed, keys).groupBy("behaviour_id").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "new_id"))).alias("_changes"))
    snapshot = F.transform_values("snapshot", lambda k, v: F.coalesce(F.try_element_at(F.col("_changes"), k), v)).cast(SNAPSHOT)
    repaired = history.join(renamed, keys, "left").join(changes, "behaviour_id", "left").withColumns({
        "item_id": F.coalesce("new_id", "item_id"),
        "snapshot": F.when(F.col("_changes").isNull(), F.col("snapshot")).otherwise(snapshot)})
    return compact_history(repaired.select(*HISTORY_COLUMNS))
