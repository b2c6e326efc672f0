"""Streaming history: form saves arrive as a stream and the history stays current.

Saves may arrive late, twice, or out of order, but the history must equal the
batch rebuild, whose order numbers and ids are ranks in (saved_at, save_id,
position) order. The stream therefore keeps order-free state that merges
commutatively, appended per micro-batch:

* ``saves``: every distinct save_id seen, with its time, size and validity
  (so repeated deliveries across batches are recognised);
* ``picked``: per history key that the batch picked, the pick count, the latest
  pick (by its natural order key) with its state, and the first pick's order
  key. Readers merge the rows of all batches, so no batch writes older keys again.

Ranks are derived when the history is materialised. All tables of a batch are
published by one commit record, so a batch replayed after a failure replaces
its own unpublished parts and never counts a pick twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions.strings import ustrip
from pickwise.operators import history as hist
from pickwise.operators.order import with_global_rank
from pickwise.plans import inputs
from pickwise.plans.store import StreamTables, VersionedTable
from pickwise.schemas import HISTORY_COLUMNS, HISTORY_KEY
from pickwise.session import new_run_dir
from pickwise.sources.tables import stream_source_path, stream_table
from pickwise.streaming.runner import run_available

def _order():
    return F.struct("saved_at", "save_id", "pos")


def _merged(picked: DataFrame) -> DataFrame:
    """One row per history key from the rows that several batches left."""
    return picked.groupBy(*HISTORY_KEY).agg(
        F.sum("picks").alias("picks"),
        F.max_by("latest", "latest_order").alias("latest"),
        F.max("latest_order").alias("latest_order"),
        F.min("first_order").alias("first_order"),
    )


class HistoryStreamState:
    """Order-free streaming state of the history below ``root``."""

    def __init__(self, spark: SparkSession, root: str, footprint: bool = False, export: DataFrame | None = None):
        self.tables = StreamTables(spark, root)
        self.footprint = footprint
        self.export = export

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(batch_id):
            return
        distinct = hist.distinct_saves(batch)
        seen = self.tables.appended("saves")
        if seen is not None:
            distinct = distinct.join(seen.select("save_id"), "save_id", "left_anti")
        checked = hist.with_save_check(distinct).checkpoint(eager=True)
        saves = checked.select("save_id", "saved_at", "user_id", F.coalesce(F.size("records"), F.lit(0)).alias("n_records"),
                               F.col("reason").isNull().alias("valid"))
        rejects = checked.filter(F.col("reason").isNotNull()).select("save_id", "user_id", "saved_at", "reason", "bad_pos")
        picks = checked.filter(F.col("reason").isNull()).select(
            "save_id", "saved_at", "user_id", F.coalesce("form_id", F.lit(1).cast("long")).alias("form_id"),
            F.posexplode("records").alias("pos", "_r"),
        ).select(
            "user_id", "form_id", F.col("_r.selected_datatype").alias("entity"),
            F.col("_r.selected_dataid").alias("item_id"), "saved_at", "save_id", "pos",
            ustrip(F.col("_r.display_data")).alias("label"), F.col("_r.formdata_snapshot").alias("snapshot"),
        )
        picked = picks.groupBy(*HISTORY_KEY).agg(
            F.count(F.lit(1)).alias("picks"),
            F.max_by(F.struct("label", "snapshot", F.col("saved_at").alias("ts")), _order()).alias("latest"),
            F.max(_order()).alias("latest_order"),
            F.min(_order()).alias("first_order"),
        )
        # Fails for a folder whose earlier batches kept their picks in another layout, rather than losing them.
        before = self.tables.appended("picked")
        tables = {"picked": picked, "saves": saves, "quarantine": rejects}
        if self.footprint:
            counts = picked.select(*HISTORY_KEY, "picks")
            counts = counts if before is None else counts.unionByName(before.select(*HISTORY_KEY, "picks"))
            tables["footprint"] = self._footprint_after(counts, picks.select("user_id").distinct())
        self.tables.commit(batch_id, **tables)

    def _footprint_after(self, counts: DataFrame, users: DataFrame) -> DataFrame:
        """The footprint of all users, worked out anew for ``users`` from their picks by key and batch."""
        keys = counts.join(users, "user_id", "left_semi").groupBy(*HISTORY_KEY).agg(F.sum("picks").alias("_p"))
        exported = self.export.join(users, "user_id", "left_semi")
        both = exported.select(*HISTORY_KEY, F.col("use_count").alias("_e")).join(keys, HISTORY_KEY, "full")
        fresh = both.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.coalesce(F.sum("_e"), F.lit(0)) + F.coalesce(F.sum("_p"), F.lit(0))).alias("n_picks"))
        previous = self.tables.latest("footprint")
        if previous is None:
            previous = hist.history_footprint(self.export)
        return previous.join(users, "user_id", "left_anti").unionByName(fresh)

    def materialize(self, export_rows: DataFrame) -> DataFrame:
        """The history: the compacted export combined with the streamed keys, with ranks derived."""
        top = hist.max_of(export_rows, "behaviour_id")
        base = hist.compact_history(export_rows)
        picked = self.tables.appended("picked")
        if picked is None:
            return base
        keys = _merged(picked)
        saves = self.tables.appended("saves").filter("valid and n_records > 0").select("save_id", "saved_at", "n_records")
        seqs = with_global_rank(saves, ["saved_at", "save_id"], name="seq", size="n_records")
        last = seqs.select(F.col("save_id").alias("_ls"), F.col("seq").alias("_lseq"))
        first = seqs.select(F.col("save_id").alias("_fs"), F.col("seq").alias("_fseq"))
        ranked = keys.join(last, keys.latest_order.save_id == last._ls).join(first, keys.first_order.save_id == first._fs).withColumns({
            "_lseq": F.col("_lseq") + F.col("latest_order.pos"), "_fseq": F.col("_fseq") + F.col("first_order.pos")})
        combined = base.join(ranked, HISTORY_KEY, "full")
        streamed = F.col("picks").isNotNull()
        out = combined.select(
            *HISTORY_KEY,
            F.when(streamed, F.col("latest.label")).otherwise(F.col("label")).alias("label"),
            F.when(streamed, F.col("latest.snapshot")).otherwise(F.col("snapshot")).alias("snapshot"),
            (F.coalesce("use_count", F.lit(0)) + F.coalesce("picks", F.lit(0))).alias("use_count"),
            F.when(streamed, F.col("latest.ts")).otherwise(F.col("last_ts")).alias("last_ts"),
            "behaviour_id",
            F.when(streamed, F.col("_lseq") + F.lit(top)).otherwise(F.col("last_seq")).alias("last_seq"),
            "_fseq",
        )
        known = out.filter(F.col("behaviour_id").isNotNull()).select(*HISTORY_COLUMNS)
        new = with_global_rank(out.filter(F.col("behaviour_id").isNull()).drop("behaviour_id"), ["_fseq"],
                               name="behaviour_id", start=top + 1)
        return known.unionByName(new.select(*HISTORY_COLUMNS))


def run_history_stream(spark: SparkSession, source: str, root: str, footprint: bool = False,
                       export: DataFrame | None = None, max_files: int | None = None) -> HistoryStreamState:
    """Run the save stream from ``source`` (folder or glob) over all available files."""
    state = HistoryStreamState(spark, root, footprint, export)
    stream = stream_table(spark, source, "form_saves", max_files)
    writer = stream.writeStream.foreachBatch(state.apply_batch)
    run_available(writer, f"{root}/checkpoint")
    return state


def stream_history(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored saves into the history, starting from the export."""
    root = new_run_dir(spark, "stream_history")
    state = run_history_stream(spark, stream_source_path(base, "form_saves"), root)
    table = VersionedTable(spark, f"{root}/history")
    table.write(state.materialize(inputs.export_rows(spark, base)))
    return table.read()


def stream_history_footprint(spark: SparkSession, base: str) -> DataFrame:
    """Per-user history size, upserted per user as the save stream is processed."""
    root = new_run_dir(spark, "stream_history_footprint")
    export = hist.compact_history(inputs.export_rows(spark, base))
    state = run_history_stream(spark, stream_source_path(base, "form_saves"), root, footprint=True, export=export)
    result = state.tables.latest("footprint")
    return result if result is not None else hist.history_footprint(export)


def quarantine_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Invalid saves of the stream, once per save_id, appended to a Parquet table.

    Repeated deliveries are identical, so saves are checked first: only ids of invalid ones are
    moved and remembered, without their records.
    """
    checked = hist.with_save_check(stream_table(spark, source, "form_saves", max_files))
    rejects = checked.filter(F.col("reason").isNotNull()).select(
        "save_id", "user_id", "saved_at", "reason", "bad_pos").dropDuplicates(["save_id"])
    out = f"{root}/quarantine"
    run_available(rejects.writeStream.format("parquet").option("path", out), f"{root}/checkpoint")
    return spark.read.parquet(out)


def stream_save_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Route invalid saves from the save stream to a quarantine table as they arrive."""
    return quarantine_stream(spark, stream_source_path(base, "form_saves"), new_run_dir(spark, "stream_save_quarantine"))
