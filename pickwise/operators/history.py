"""Selection history: validating saves, folding picks, merging and numbering.

The history keeps one row per (user, form, field, value). Every pick adds one
to its row's count and replaces its label, snapshot and time, so the snapshot
is always the form state of the latest pick of that value. Order numbers
(``last_seq``) and insertion ids (``behaviour_id``) are gapless ranks over the
whole log and are computed with distributed ranking, never with a global
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.json import parse_json, v_get
from pickwise.functions.strings import ustrip
from pickwise.operators.logins import utc_day
from pickwise.operators.order import with_global_rank
from pickwise.schemas import HISTORY_COLUMNS, HISTORY_KEY, SNAPSHOT

_RECORD_FIELDS = [
    ("selected_datatype", "null_datatype"),
    ("selected_dataid", "null_dataid"),
    ("display_data", "null_display_data"),
    ("formdata_snapshot", "null_snapshot"),
]


def distinct_saves(saves: DataFrame) -> DataFrame:
    """One row per save_id: repeated deliveries of a save are identical copies.

    The aggregate runs partially before the shuffle, so even a save delivered
    a huge number of times reaches the shuffle once per map task.
    """
    return saves.dropDuplicates(["save_id"])


def _record_bad(r: Column) -> Column:
    return F.greatest(*[r[name].isNull() for name, _ in _RECORD_FIELDS])


def with_save_check(saves: DataFrame) -> DataFrame:
    """Add ``reason`` and ``bad_pos`` (0-based) of the first problem of a save; null when valid."""
    first_bad = F.array_position(F.transform("records", _record_bad), True).cast("int")  # 1-based, 0 = none
    bad_rec = F.element_at("records", F.when(first_bad > 0, first_bad))
    field_reason = F.coalesce(*[F.when(bad_rec[name].isNull(), F.lit(code)) for name, code in _RECORD_FIELDS])
    reason = F.when(F.col("records").isNull(), F.lit("null_records")).when(first_bad > 0, field_reason)
    bad_pos = F.when(F.col("records").isNotNull() & (first_bad > 0), (first_bad - 1).cast("int"))
    return saves.withColumn("reason", reason).withColumn("bad_pos", bad_pos)


def save_rejects(saves: DataFrame) -> DataFrame:
    """Invalid saves, one row per save_id, with the first reason and record position."""
    checked = with_save_check(distinct_saves(saves.select("save_id", "user_id", "saved_at", "records")))
    return checked.filter(F.col("reason").isNotNull()).select(
        "save_id", "user_id", "saved_at", "reason", "bad_pos"
    )


def valid_saves(saves: DataFrame) -> DataFrame:
    """Distinct saves whose every record is complete (an empty record list is valid)."""
    checked = with_save_check(distinct_saves(saves))
    return checked.filter(F.col("reason").isNull()).drop("reason", "bad_pos")


def _explode_records(saves: DataFrame) -> DataFrame:
    """One selection row per record; ``_first_seq`` is the order number of a save's first record."""
    rec = F.col("_rec")
    return saves.select(
        "save_id", "saved_at", "user_id", "form_id", "_first_seq", F.posexplode("records").alias("pos", "_rec")
    ).select(
        (F.col("_first_seq") + F.col("pos")).alias("seq"),
        "save_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("saved_at").alias("ts"),
        "user_id",
        F.coalesce(F.col("form_id"), F.lit(1).cast("long")).alias("form_id"),
        rec["selected_datatype"].alias("entity"),
        rec["selected_dataid"].alias("item_id"),
        ustrip(rec["display_data"]).alias("label"),
        rec["formdata_snapshot"].alias("snapshot"),
    )


SELECTION_COLUMNS = ["seq", "save_id", "pos", "ts", "user_id", "form_id", "entity", "item_id", "label", "snapshot"]


def flatten_submissions(saves: DataFrame) -> DataFrame:
    """One row per record of a valid save, numbered by (saved_at, save_id, pos).

    ``seq`` is the 1-based rank over all selection rows. Only ids, times and record counts are
    sorted for it; the records, which are large, are moved once, to drop repeated deliveries.
    """
    sizes = with_save_check(saves).filter(F.col("reason").isNull() & (F.size("records") > 0)).select(
        "save_id", "saved_at", F.size("records").alias("_taken"))
    firsts = with_global_rank(distinct_saves(sizes), ["saved_at", "save_id"], name="_first_seq", size="_taken")
    return _explode_records(valid_saves(saves).join(firsts.select("save_id", "_first_seq"), "save_id")).select(*SELECTION_COLUMNS)


def parse_snapshot_text(text: Column) -> Column:
    """JSON object text of field to integer-or-null as a map; anything else gives null."""
    return v_get(parse_json(text), "map<string,bigint>").cast(SNAPSHOT)


def import_behaviour_export(export: DataFrame) -> DataFrame:
    """The legacy export in the history schema, every exported row kept."""
    return export.select(
        F.col("userid").alias("user_id"),
        F.col("formid").alias("form_id"),
        F.col("selecteddatatype").alias("entity"),
        F.col("selecteddataid").alias("item_id"),
        F.col("displaydata").alias("label"),
        parse_snapshot_text(F.col("formdata")).alias("snapshot"),
        F.col("count").alias("use_count"),
        F.col("timestamp").alias("last_ts"),
        F.col("userbehaviourid").alias("behaviour_id"),
        F.col("userbehaviourid").alias("last_seq"),
    )


def max_of(df: DataFrame, column: str) -> int:
    """Largest value of ``column`` (0 for an empty table); one scalar to the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def fold_history(base: DataFrame, selections: DataFrame, order_offset: int, id_offset: int) -> DataFrame:
    """Fold ``selections`` (with a 1-based ``seq``) into ``base`` history rows.

    A selection's order number is ``order_offset + seq``; base rows order by
    their ``last_seq``. Per key: counts add up, the member with the largest
    order number supplies label, snapshot and time, the smallest base id is
    kept, and keys new to ``base`` get ids ``id_offset + 1, + 2, ...`` in
    order of their first selection. Repeated base keys merge by the same rules.
    """
    no_long = F.lit(None).cast("long")
    from_base = base.select(
        *HISTORY_KEY,
        F.col("use_count").alias("_cnt"),
        F.col("last_seq").alias("_ord"),
        "label",
        "snapshot",
        F.col("last_ts").alias("_ts"),
        F.col("behaviour_id").alias("_bid"),
        no_long.alias("_first"),
    )
    order = F.col("seq") + F.lit(order_offset)
    from_sel = selections.select(
        *HISTORY_KEY,
        F.lit(1).cast("long").alias("_cnt"),
        order.alias("_ord"),
        "label",
        "snapshot",
        F.col("ts").alias("_ts"),
        no_long.alias("_bid"),
        order.alias("_first"),
    )
    folded = (
        from_base.unionByName(from_sel)
        .groupBy(*HISTORY_KEY)
        .agg(
            F.sum("_cnt").alias("use_count"),
            F.max_by(F.struct("label", "snapshot", "_ts"), "_ord").alias("_latest"),
            F.max("_ord").alias("last_seq"),
            F.min("_bid").alias("_bid"),
            F.min("_first").alias("_first"),
        )
        .select(
            *HISTORY_KEY,
            F.col("_latest.label").alias("label"),
            F.col("_latest.snapshot").alias("snapshot"),
            "use_count",
            F.col("_latest._ts").alias("last_ts"),
            "_bid",
            "last_seq",
            "_first",
        )
        .checkpoint(eager=True)
    )
    known = folded.filter(F.col("_bid").isNotNull()).withColumnRenamed("_bid", "behaviour_id")
    new = with_global_rank(
        folded.filter(F.col("_bid").isNull()).drop("_bid"), ["_first"], name="behaviour_id", start=id_offset + 1
    )
    return known.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))


def build_history(selections: DataFrame) -> DataFrame:
    """History of a selection log alone, starting from an empty history."""
    return fold_history(_empty_history(selections), selections, 0, 0)


def _empty_history(like: DataFrame) -> DataFrame:
    return like.limit(0).select(*[F.lit(None).cast(t).alias(c) for c, t in _HISTORY_TYPES])


_HISTORY_TYPES = [
    ("user_id", "long"), ("form_id", "long"), ("entity", "string"), ("item_id", "long"),
    ("label", "string"), ("snapshot", "map<string,bigint>"), ("use_count", "long"),
    ("last_ts", "timestamp"), ("behaviour_id", "long"), ("last_seq", "long"),
]


def compact_history(history: DataFrame) -> DataFrame:
    """One row per key of a history with repeated keys (for example an import)."""
    return fold_history(history, _no_selections(history), 0, 0)


def _no_selections(like: DataFrame) -> DataFrame:
    return like.limit(0).select(
        F.lit(None).cast("long").alias("seq"),
        *[F.lit(None).cast(t).alias(c) for c, t in _HISTORY_TYPES[:4]],
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast(SNAPSHOT).alias("snapshot"),
        F.lit(None).cast("timestamp").alias("ts"),
    )


def rebuild_history(export_rows: DataFrame, selections: DataFrame) -> DataFrame:
    """History from the imported export followed by every selection.

    Export rows order by their id; selection ``seq`` continues after the
    largest export id, and keys new to the export get ids above it. The
    export may be raw or already compacted (its ``last_seq`` keeps the
    largest id of each key).
    """
    top = max_of(export_rows, "last_seq")
    return fold_history(export_rows, selections, top, top)


def merge_history(history: DataFrame, batch_selections: DataFrame, id_floor: int = 0) -> DataFrame:
    """Upsert a batch of selections (``seq`` 1.. within the batch) into a history.

    Known keys add their picks and take the latest state; order numbers
    continue after the largest ``last_seq`` and new keys get ids above the
    largest ``behaviour_id`` (and above ``id_floor``, the largest id ever
    issued, which a compacted import may no longer show).
    """
    ids_from = max(max_of(history, "behaviour_id"), id_floor)
    return fold_history(history, batch_selections, max_of(history, "last_seq"), ids_from)


def daily_changes(history: DataFrame, selections: DataFrame, id_floor: int = 0) -> DataFrame:
    """The rows of ``history`` that each UTC day of ``selections`` changes, as that day leaves them.

    One row per key and ``day`` with picks, equal to merging the days one after the other. The
    selections are read once, to fold them by key and day. Counts and ids are worked out without
    labels and snapshots, which are large.
    """
    offset = max_of(history, "last_seq")
    daily = selections.groupBy(*HISTORY_KEY, utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("_picks"),
        F.max_by(F.struct("label", "snapshot", F.col("ts").alias("last_ts")), "seq").alias("_latest"),
        (F.max("seq") + offset).alias("last_seq"),
        F.min("seq").alias("_first"),
    ).checkpoint(eager=True)
    before = history.select(*HISTORY_KEY, F.col("use_count").alias("_picks"), "behaviour_id")
    # A key has at most one row per day here, so its window stays small however often it is picked.
    by_key = Window.partitionBy(*HISTORY_KEY)
    so_far = by_key.orderBy(F.col("day").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = before.unionByName(daily.select(*HISTORY_KEY, "day", "_picks", "_first"), allowMissingColumns=True).select(
        *HISTORY_KEY, "day", "_first", F.sum("_picks").over(so_far).alias("use_count"),
        F.min("behaviour_id").over(by_key).alias("_known"), F.min("_first").over(by_key).alias("_new"),
    ).filter(F.col("day").isNotNull()).checkpoint(eager=True)
    new = with_global_rank(counts.filter(F.col("_known").isNull() & (F.col("_first") == F.col("_new"))).select("_new"), ["_new"],
                           name="_id", start=max(max_of(history, "behaviour_id"), id_floor) + 1)
    # The first pick of a key on a day tells the row.
    counts = counts.join(new, "_new", "left").select("_first", "use_count", F.coalesce("_known", "_id").alias("behaviour_id"))
    return daily.join(counts, "_first").select("*", "_latest.*").select(*HISTORY_COLUMNS, "day")


def latest_rows(changes: DataFrame) -> DataFrame:
    """The history that rows of several times add up to: the last one of each key."""
    rest = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY]
    last = changes.groupBy(*HISTORY_KEY).agg(F.max_by(F.struct(*rest), "last_seq").alias("_last"))
    return last.select(*HISTORY_KEY, "_last.*").select(*HISTORY_COLUMNS)


def number_history(history: DataFrame, start: int = 1) -> DataFrame:
    """Renumber ``behaviour_id`` gaplessly from ``start`` in order of the current ids."""
    ranked = with_global_rank(history.withColumnRenamed("behaviour_id", "_old_id"), ["_old_id"],
                              name="behaviour_id", start=start)
    return ranked.select(*HISTORY_COLUMNS)


FORM_FIELD_SET = ["Activity", "Allocation", "Assignee", "Incharge", "Requester"]


def completeness(snapshot: Column, fields: list[str] | None = None) -> Column:
    """Number of ``fields`` (exact case) present in the snapshot with a non-null value."""
    fields = fields or FORM_FIELD_SET
    counted = F.map_filter(snapshot, lambda k, v: k.isin(*fields) & v.isNotNull())
    return F.coalesce(F.size(counted), F.lit(0)).cast("int")


def history_footprint(history: DataFrame) -> DataFrame:
    """Remembered rows and total picks per user."""
    return history.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("use_count").alias("n_picks")
    )


def popular_pick_table(history: DataFrame) -> DataFrame:
    """Per (user, form, field): the row with the largest count, then latest time, then id.

    A null time ranks above every time, as the source database orders it.
    """
    best = F.max_by(
        F.struct("item_id", "use_count", "last_ts"),
        F.struct("use_count", F.col("last_ts").isNull(), "last_ts", "behaviour_id"),
    )
    return history.groupBy("user_id", "form_id", "entity").agg(best.alias("_b")).select(
        "user_id", "form_id", "entity", "_b.item_id", "_b.use_count", "_b.last_ts"
    )
