"""History jobs: validating saves, rebuilding, merging, storing and exporting history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.operators import as_of
from pickwise.operators import history as hist
from pickwise.operators import repair
from pickwise.operators import templates
from pickwise.operators.logins import utc_day
from pickwise.plans import inputs
from pickwise.plans.inputs import DEFAULT_CUTOFF, ts_literal
from pickwise.plans.store import VersionedTable
from pickwise.schemas import HISTORY, HISTORY_COLUMNS, HISTORY_KEY
from pickwise.session import new_run_dir
from pickwise.sources.tables import read_table


def flatten_submissions(spark: SparkSession, base: str) -> DataFrame:
    """One ordered selection row per record of every valid save."""
    return inputs.selections(spark, base)


def save_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid saves with the first reason and record position."""
    return hist.save_rejects(read_table(spark, base, "form_saves"))


def build_history(spark: SparkSession, base: str) -> DataFrame:
    """History of the valid saves alone, from an empty start."""
    return hist.build_history(inputs.selections(spark, base))


def import_behaviour_export(spark: SparkSession, base: str) -> DataFrame:
    """The legacy export in the history schema, every row kept."""
    return inputs.export_rows(spark, base)


def compact_export(spark: SparkSession, base: str) -> DataFrame:
    """The legacy export with repeated keys merged into one row per key."""
    return hist.compact_history(inputs.export_rows(spark, base))


def rebuild_history(spark: SparkSession, base: str) -> DataFrame:
    """Current history: the export followed by every valid save."""
    return inputs.history(spark, base)


def history_as_of(spark: SparkSession, base: str, t: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """History as it stood at ``t``: the export and the valid saves made before ``t``."""
    return inputs.history(spark, base, before=t)


def merge_history(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Upsert the saves from ``cutoff`` on into the history stored as of ``cutoff``."""
    table = VersionedTable(spark, new_run_dir(spark, "merge_history") + "/history")
    table.write(inputs.history(spark, base, before=cutoff), note="before cutoff")
    batch = hist.flatten_submissions(inputs.saves(spark, base, since=cutoff))
    issued = hist.max_of(inputs.export_rows(spark, base), "behaviour_id")
    table.write(hist.merge_history(table.read(), batch, id_floor=issued), note="merged batch")
    return table.read()


def save_forms(spark: SparkSession, base: str) -> DataFrame:
    """The save job: quarantine invalid saves, fold valid ones onto the export, publish history."""
    saves = read_table(spark, base, "form_saves")
    root = new_run_dir(spark, "save_forms")
    VersionedTable(spark, f"{root}/quarantine").write(hist.save_rejects(saves))
    table = VersionedTable(spark, f"{root}/history")
    table.write(hist.compact_history(inputs.export_rows(spark, base)), note="export")
    table.write(hist.rebuild_history(table.read(), hist.flatten_submissions(saves)), note="saves")
    return table.read()


def history_store(spark: SparkSession, base: str) -> DataFrame:
    """Persist the current history as a new version and read it back."""
    table = VersionedTable(spark, new_run_dir(spark, "history_store") + "/history")
    table.write(inputs.history(spark, base).select(*HISTORY_COLUMNS))
    return table.read()


def number_history(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    """Current history with gapless insertion ids from ``start``."""
    return hist.number_history(inputs.history(spark, base), start)


def export_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the current history in the legacy export layout, with gapless ids."""
    numbered = hist.number_history(inputs.history(spark, base), 1)
    legacy = numbered.select(
        F.col("behaviour_id").alias("userbehaviourid"),
        F.col("user_id").alias("userid"),
        F.col("form_id").alias("formid"),
        F.col("entity").alias("selecteddatatype"),
        F.col("item_id").alias("selecteddataid"),
        F.col("label").alias("displaydata"),
        F.when(F.col("snapshot").isNotNull(), F.to_json("snapshot")).alias("formdata"),
        F.col("use_count").alias("count"),
        F.col("last_ts").alias("timestamp"),
    )
    table = VersionedTable(spark, new_run_dir(spark, "export_history") + "/export")
    table.write(legacy)
    return table.read()


def replay_saves_daily(spark: SparkSession, base: str) -> DataFrame:
    """Apply valid saves by UTC day, keeping the history as each day left it; the history after the last day."""
    return replay_days(spark, base, new_run_dir(spark, "replay_saves_daily"))


def replay_days(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Apply the saves of all days after the last finished one below ``root``.

    Every day's changed rows are worked out in one pass and published together with the last
    day's date. A run that stops before that leaves nothing behind that counts, and the next
    one starts after the last finished day, so no day is applied twice.
    """
    start, days = VersionedTable(spark, f"{root}/start"), VersionedTable(spark, f"{root}/days")
    export = inputs.export_rows(spark, base)
    if start.latest_version() is None:
        start.write(hist.compact_history(export))
    saves, day = read_table(spark, base, "form_saves"), utc_day(F.col("saved_at"))
    finished = days.notes()
    if finished is not None:
        saves = saves.filter(day > F.lit(finished.agg(F.max("note")).first()[0]).cast("date"))
    last = saves.agg(F.max(day)).first()[0]
    if last is not None:
        changes = hist.daily_changes(replayed_history(spark, root), hist.flatten_submissions(saves),
                                     hist.max_of(export, "behaviour_id"))
        days.write(changes.repartitionByRange("day", *HISTORY_KEY), note=last.isoformat(), parts=["day"])
    return replayed_history(spark, root)


def _day_changes(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/days").read_all(T.StructType([*HISTORY.fields, T.StructField("day", T.DateType())]))


def replayed_history(spark: SparkSession, root: str, until: date | None = None) -> DataFrame:
    """The history that a daily replay below ``root`` left after the day ``until``, or after its last day."""
    changes = _day_changes(spark, root)
    if until is not None:
        changes = changes.filter(F.col("day") <= F.lit(until))
    return hist.latest_rows(VersionedTable(spark, f"{root}/start").read().unionByName(changes.drop("day")))


def day_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the history that a daily replay below ``root`` left, by day: a day's saves count from the next day on."""
    start = VersionedTable(spark, f"{root}/start").read().withColumn("day", F.lit(None).cast("date"))
    return as_of.with_validity(start.unionByName(_day_changes(spark, root)), "day")


def history_footprint(spark: SparkSession, base: str) -> DataFrame:
    """Remembered rows and picks per user."""
    return hist.history_footprint(inputs.history(spark, base))


def snapshot_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Filled form fields of each remembered snapshot."""
    return inputs.history(spark, base).select(*HISTORY_KEY, hist.completeness(F.col("snapshot")).alias("completeness"))


def popular_pick_table(spark: SparkSession, base: str) -> DataFrame:
    """Each user's habitual value per form and field."""
    return hist.popular_pick_table(inputs.history(spark, base))


def stale_history_ids(spark: SparkSession, base: str) -> DataFrame:
    """Remembered values that none of the user's loaded picklists holds."""
    catalog = inputs.catalog(spark, base)
    owners = repair.user_items(catalog).select("_owner").distinct().withColumn("has_catalog", F.lit(True))
    return repair.stale_rows(inputs.history(spark, base), catalog).join(owners, "_owner", "left").select(
        *HISTORY_KEY, "use_count", F.coalesce("has_catalog", F.lit(False)).alias("has_catalog")
    )


def repair_history(spark: SparkSession, base: str) -> DataFrame:
    """Point values that left the user's picklists to the item of the same name; written as a new history version."""
    table = VersionedTable(spark, new_run_dir(spark, "repair_history") + "/history")
    table.write(inputs.history(spark, base), note="before repair")
    table.write(repair.repair_history(table.read(), inputs.catalog(spark, base)), note="repaired")
    return table.read()


def form_templates(spark: SparkSession, base: str, min_saves: int = 3) -> DataFrame:
    """Combinations of field values that each user saved at least ``min_saves`` times."""
    return templates.form_templates(hist.valid_saves(read_table(spark, base, "form_saves")), min_saves)
