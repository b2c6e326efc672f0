"""Streams over browser events and login headers.

Event streams keep their own event-time watermark: before each micro-batch
the watermark is the largest event time of earlier batches minus the allowed
delay. Events at or behind it are dropped as late; results are emitted once
the watermark has passed them, and events still waiting are kept in a pending
table. The result of a run adds what the pending events give if no more input
comes; this leaves the stored state alone, so a later run goes on with the
events that are still waiting.

The folder ``root`` holds all state of a stream. A run with the same folder
goes on where the last one ended or was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.operators import forms as fm
from pickwise.operators import logins as lg
from pickwise.operators.forms import EMIT_COLUMNS
from pickwise.plans.store import StreamTables
from pickwise.session import new_run_dir
from pickwise.sources.tables import stream_source_path, stream_table
from pickwise.streaming.runner import run_available

_US = 1_000_000
_BEFORE_ALL_US = -(2**62)


class WatermarkedEvents:
    """Pending events, emitted output and the watermark of one event stream below ``root``.

    A subclass names the event kinds it needs and says what a watermark lets out.
    """

    kinds: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str, delay_s: float):
        self.spark = spark
        self.tables = StreamTables(spark, root)
        self.delay_us = int(delay_s * _US)

    def advance(self, events: DataFrame, watermark_us: int) -> dict[str, DataFrame]:
        """Tables ``output`` and ``pending``, and any others, once the watermark stands there."""
        raise NotImplementedError

    def drain(self, pending: DataFrame) -> DataFrame:
        """What the pending events give if no more events come."""
        raise NotImplementedError

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(batch_id):
            return
        clock, pending = self.tables.latest("clock"), self.tables.latest("pending")
        top = _BEFORE_ALL_US if clock is None else clock.first()["max_ts_us"]
        watermark = top if clock is None else top - self.delay_us
        # The clock follows every event of the batch, also of kinds that this stream leaves out.
        newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        events = batch.filter(F.col("kind").isin(*self.kinds) & (F.unix_micros("ts") > watermark))
        events = fm.distinct_events(events if pending is None else pending.unionByName(events)).checkpoint(eager=True)
        clock = self.spark.range(1).select(F.lit(max(top, newest or top)).cast("long").alias("max_ts_us"))
        self.tables.commit(batch_id, clock=clock, **self.advance(events, watermark))

    def result(self) -> DataFrame | None:
        """Everything emitted so far and what is still pending, as if the input had ended."""
        emitted = self.tables.appended("output")
        return None if emitted is None else emitted.unionByName(self.drain(self.tables.latest("pending")))

    def run(self, source: str, max_files: int | None = None) -> DataFrame | None:
        """Read all new events of ``source``, a folder or glob, and return the result."""
        stream = stream_table(self.spark, source, "field_events", max_files)
        run_available(stream.writeStream.foreachBatch(self.apply_batch), f"{self.tables.root}/checkpoint")
        return self.result()


class ProgressiveState(WatermarkedEvents):
    """Replays picks per tab once the watermark has passed them; keeps each tab's form state."""

    kinds = ("pick", "reset")

    def _replay(self, events: DataFrame) -> DataFrame:
        """The events with their form state, which starts from the stored state of their tab."""
        tabs, events = self.tables.latest("tabs"), events.withColumn("_seed", F.lit(False))
        if tabs is not None:
            # One pick per tab and filled field, ordered before every event of the tab.
            seeds = tabs.join(events.select("tab_id").distinct(), "tab_id", "left_semi").select(
                "tab_id", "user_id", F.explode("fields").alias("field", "item_id")).filter("item_id is not null")
            events = events.unionByName(seeds.select(
                "*", F.lit("pick").alias("kind"), F.timestamp_seconds(F.lit(-62135596800)).alias("ts"),
                F.lit(True).alias("_seed")), allowMissingColumns=True)
        return fm.with_form_state(events)

    def advance(self, events: DataFrame, watermark_us: int) -> dict[str, DataFrame]:
        passed = F.unix_micros("ts") <= watermark_us
        replayed = self._replay(events.filter(passed)).checkpoint(eager=True)
        tabs = replayed.filter("not _seed").groupBy("tab_id").agg(
            F.max_by(F.struct("user_id", F.col("snapshot").alias("fields")), F.struct("ts", "event_id")).alias("_last")
        ).select("tab_id", "_last.*")
        before = self.tables.latest("tabs")
        if before is not None:
            tabs = before.join(tabs.select("tab_id"), "tab_id", "left_anti").unionByName(tabs)
        return {"output": fm.selections_of(replayed.filter("not _seed")), "pending": events.filter(~passed), "tabs": tabs}

    def drain(self, pending: DataFrame) -> DataFrame:
        return fm.selections_of(self._replay(pending).filter("not _seed"))


def progressive_stream(spark: SparkSession, source: str, root: str, delay_s: float = 3600.0,
                       max_files: int | None = None) -> DataFrame | None:
    """Selections with their form state from the events of ``source``; None before any event."""
    return ProgressiveState(spark, root, delay_s).run(source, max_files)


def stream_progressive_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Emit saved selections with their form state from the browser event stream."""
    root = new_run_dir(spark, "stream_progressive_snapshots")
    return progressive_stream(spark, stream_source_path(base, "field_events"), root)


class DebounceState(WatermarkedEvents):
    """Emits the last input of each burst once the watermark passes it plus the gap."""

    kinds = ("input", "click", "focus")

    def __init__(self, spark: SparkSession, root: str, delay_s: float, gap_ms: int):
        super().__init__(spark, root, delay_s)
        self.gap_ms = gap_ms

    def advance(self, events: DataFrame, watermark_us: int) -> dict[str, DataFrame]:
        ts, gap_us = F.unix_micros("ts"), self.gap_ms * 1000
        in_order = Window.partitionBy("tab_id", "field").orderBy("ts", "event_id")
        onwards = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        following = F.lead(ts).over(in_order)
        inputs = events.filter("kind = 'input'").withColumn("_ends", following.isNull() | (following - ts > gap_us))
        # A burst is final once the watermark passes its last input plus the gap.
        closed = F.first(F.when(F.col("_ends"), ts + gap_us < watermark_us), ignorenulls=True).over(onwards)
        others = events.filter("kind <> 'input'").withColumns({"_ends": F.lit(True), "_closed": ts <= watermark_us})
        events = inputs.withColumn("_closed", closed).unionByName(others).checkpoint(eager=True)
        return {"output": events.filter("_ends and _closed").select(*EMIT_COLUMNS),
                "pending": events.filter("not _closed").drop("_ends", "_closed")}

    def drain(self, pending: DataFrame) -> DataFrame:
        return fm.debounce_keystrokes(pending, self.gap_ms)


def debounce_stream(spark: SparkSession, source: str, root: str, delay_s: float = 10.0, gap_ms: int = 200,
                    max_files: int | None = None) -> DataFrame | None:
    """Lookups from the keystrokes, clicks and focus events of ``source``; None before any event."""
    return DebounceState(spark, root, delay_s, gap_ms).run(source, max_files)


def stream_debounce_keystrokes(spark: SparkSession, base: str) -> DataFrame:
    """Debounce the keystroke stream into lookups, with a bounded wait for late events."""
    root = new_run_dir(spark, "stream_debounce_keystrokes")
    return debounce_stream(spark, stream_source_path(base, "field_events"), root)


class UserSpaceState:
    """Directory of valid spaces, upserted per space, plus an append-only reject output."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = StreamTables(spark, root)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(batch_id):
            return
        resolved = lg.resolve_user_spaces(batch).checkpoint(eager=True)
        rejects = resolved.filter("reject_reason is not null").select("login_id", "seen_at", "reject_reason")
        spaces = resolved.filter("reject_reason is null").groupBy("space_key").agg(
            F.max_by(F.struct("user_id", "db_name", "base_url"), F.struct("seen_at", "login_id")).alias("latest"),
            F.max(F.struct("seen_at", "login_id")).alias("latest_at"),
            F.count(F.lit(1)).alias("logins"),
            F.min("seen_at").alias("first_seen"),
        )
        previous = self.tables.latest("spaces")
        if previous is not None:
            spaces = previous.unionByName(spaces).groupBy("space_key").agg(
                F.max_by("latest", "latest_at").alias("latest"),
                F.max("latest_at").alias("latest_at"),
                F.sum("logins").alias("logins"),
                F.min("first_seen").alias("first_seen"),
            )
        self.tables.commit(batch_id, spaces=spaces, rejects=rejects)

    def directory(self) -> DataFrame:
        return self.tables.latest("spaces").select("space_key", "latest.user_id", "latest.db_name", "latest.base_url",
                                                   "logins", "first_seen")


def run_user_space_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> UserSpaceState:
    """Read all new login headers of ``source``, a folder or glob, into the directory below ``root``."""
    state = UserSpaceState(spark, root)
    stream = stream_table(spark, source, "logins", max_files)
    run_available(stream.writeStream.foreachBatch(state.apply_batch), f"{root}/checkpoint")
    return state


def stream_user_spaces(spark: SparkSession, base: str) -> DataFrame:
    """Keep the directory of valid user spaces current from the login stream."""
    root = new_run_dir(spark, "stream_user_spaces")
    return run_user_space_stream(spark, stream_source_path(base, "logins"), root).directory()
