"""A trained predictor of picks: many statistics propose a value, and the model has learned how far to trust each.

A statistic is the most used value under some key: a user's field, a user's field beside another
field's value, a field over all users and so on. How often such proposals were right, by kind,
support and share, is learned from later picks than those that were counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Proposals that nothing is known of count as one right in ten.
_PRIOR_HITS, _PRIOR_TRIES = 1, 10


def as_picks(rows: DataFrame, uses: Column) -> DataFrame:
    """Selections or history rows with their ``uses`` and ``context``: the form's other filled fields, ignoring case."""
    others = F.map_filter("snapshot", lambda k, v: v.isNotNull() & (F.lower(k) != F.lower(F.col("entity"))))
    return rows.withColumns({"uses": uses, "context": F.coalesce(F.map_entries(others), F.array())})


def _with_keys(picks: DataFrame) -> DataFrame:
    """One row for each pick and ``key`` that it counts under; the first part of a key names its kind."""
    user, form = F.col("user_id").cast("string"), F.col("form_id").cast("string")

    def beside(kind: str, *owner: Column) -> Column:
        return F.transform("context", lambda e: F.array(F.lit(kind), *owner, F.col("entity"), e["key"], e["value"].cast("string")))

    alone = F.array(F.array(F.lit("all"), F.col("entity")), F.array(F.lit("user"), user, F.col("entity")),
                    F.array(F.lit("user_lately"), user, F.col("entity")), F.array(F.lit("user_form"), user, form, F.col("entity")))
    return picks.withColumn("key", F.explode(F.concat(alone, beside("all_beside"), beside("user_beside", user))))


def count_statistics(picks: DataFrame) -> DataFrame:
    """(key, item_id, sign): the most used value under each key; ``sign`` is its kind, support and share.

    A history row counts with all its uses, but once where only its latest use tells something: beside its
    snapshot, and in what a user picked lately.
    """
    kind = F.get("key", F.lit(0))
    uses = F.when(kind.endswith("_beside") | kind.endswith("_lately"), F.lit(1)).otherwise(F.col("uses"))
    per_item = _with_keys(picks).withColumn("uses", uses).groupBy("key", "item_id").agg(
        F.sum("uses").alias("uses"), F.max("ts").alias("_latest"))
    best = per_item.groupBy("key").agg(F.max_by("item_id", F.struct("uses", "_latest", "item_id")).alias("item_id"),
                                       F.max("uses").alias("_top"), F.sum("uses").alias("_all"))
    sign = F.concat_ws("/", F.get("key", F.lit(0)), F.least(F.floor(F.log2("_all")), F.lit(12)), F.floor(10 * F.col("_top") / F.col("_all")))
    return best.select("key", "item_id", sign.alias("sign"))


def learn_trust(statistics: DataFrame, later_picks: DataFrame) -> DataFrame:
    """(sign, trust): the share of ``later_picks`` that proposals of each sign got right; a few hundred rows at most."""
    proposed = _with_keys(later_picks).select("key", F.col("item_id").alias("_picked")).join(statistics, "key")
    hits = F.count_if(F.col("item_id") == F.col("_picked"))
    return proposed.groupBy("sign").agg(((hits + _PRIOR_HITS) / (F.count(F.lit(1)) + _PRIOR_TRIES)).alias("trust"))


def predict(picks: DataFrame, statistics: DataFrame, trust: DataFrame, row_id: list[str]) -> DataFrame:
    """(row_id, learned_id): the most trusted proposal for each row whose field was ever picked."""
    # Signs are kinds x support x share, so the table of trust stays small whatever it was learned from.
    proposed = _with_keys(picks).select(*row_id, "key").join(statistics, "key").join(F.broadcast(trust), "sign", "left")
    known = F.coalesce("trust", F.lit(_PRIOR_HITS / _PRIOR_TRIES))
    return proposed.groupBy(*row_id).agg(F.max_by("item_id", F.struct(known, F.col("key"))).alias("learned_id"))
