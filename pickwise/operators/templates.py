"""Form templates: combinations of field values that a user saves again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.schemas import FORM_FIELDS

_OWNER = ["user_id", "form_id"]


def _filled(values: Column) -> Column:
    """Number of non-null entries."""
    return F.size(F.filter(values, lambda v: v.isNotNull()))


def _subset(values: str, mask: str, n: int) -> Column:
    """The entries of ``values`` whose bit is set in ``mask``, null in place of the others."""
    return F.array(*[F.when(F.col(mask).bitwiseAND(F.lit(1 << i)) != 0, F.get(values, F.lit(i))) for i in range(n)])


def form_templates(saves: DataFrame, min_saves: int = 3, fields: list[str] | None = None) -> DataFrame:
    """Sets of two or more (field, value) pairs that at least ``min_saves`` forms of one user and form hold.

    ``saves`` are valid saves with records; a form is the state after its last record. A set that
    could take a further pair without losing a form is left out: the larger set says as much.
    """
    fields = fields or FORM_FIELDS
    last = F.element_at("records", -1)["formdata_snapshot"]
    forms = saves.filter(F.size("records") > 0).select(
        "user_id", F.coalesce("form_id", F.lit(1).cast("long")).alias("form_id"), "saved_at",
        F.array(*[F.try_element_at(last, F.lit(f)) for f in fields]).alias("values"))
    # Equal forms are counted before their at most 2^fields subsets are made.
    equal = forms.groupBy(*_OWNER, "values").agg(F.count(F.lit(1)).alias("saves"), F.max("saved_at").alias("last_saved"))
    masks = F.explode(F.sequence(F.lit(1), F.lit(2 ** len(fields) - 1)))
    subsets = equal.withColumn("_mask", masks).withColumn("_set", _subset("values", "_mask", len(fields)))
    subsets = subsets.filter((_filled(F.col("_set")) == F.bit_count("_mask")) & (F.bit_count("_mask") >= 2))
    counted = subsets.groupBy(*_OWNER, F.col("_set").alias("values")).agg(
        F.sum("saves").alias("saves"), F.max("last_saved").alias("last_saved")).filter(F.col("saves") >= min_saves)

    # Each set tells the sets with one pair less how many forms it keeps.
    smaller = counted.filter(_filled(F.col("values")) > 2).withColumn("_without", F.explode(F.sequence(F.lit(0), F.lit(len(fields) - 1))))
    smaller = smaller.filter(F.get("values", F.col("_without")).isNotNull()).select(
        *_OWNER, F.array(*[F.when(F.col("_without") != i, F.get("values", F.lit(i))) for i in range(len(fields))]).alias("values"),
        F.lit(None).cast("long").alias("saves"), F.lit(None).cast("timestamp").alias("last_saved"), F.col("saves").alias("_larger"))
    both = counted.withColumn("_larger", F.lit(None).cast("long")).unionByName(smaller)
    sets = both.groupBy(*_OWNER, "values").agg(*[F.max(c).alias(c) for c in ("saves", "last_saved", "_larger")])
    pairs = [F.concat(F.lit(f"{f}="), F.get("values", F.lit(i)).cast("string")) for i, f in enumerate(fields)]
    return sets.filter(F.col("_larger").isNull() | (F.col("_larger") < F.col("saves"))).select(
        *_OWNER, F.concat_ws(", ", *pairs).alias("fields"), _filled(F.col("values")).alias("size"), "saves", "last_saved")
