"""Streams that stop between any two writes go on without losing or repeating anything."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pickwise.operators.history import compact_history
from pickwise.plans import  inputs
from pickwise.schemas import FORM_SAVES
from pickwise.streaming import event_streams, history_stream

LONG_S = 400 * 86_400.0


def _footprint(spark, base, source, root):
    export = compact_history(inputs.export_rows(spark, base))
    state = history_stream.run_history_stream(spark, source, root, footprint=True, export=export)
    return state.tables.latest("footprint")


def _rows(df):
    texts = [F.to_json(c).alias(c) if t.startswith("map") else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(row) for row in df.select(*sorted(texts, key=str)).collect()), key=repr)


def test_watermark_follows_all_events_and_drops_late_ones(spark, tmp_path):
    # Made-up events: a reset, which debouncing leaves out, moves the watermark past the late click.
    schema = "event_id long, tab_id long, user_id long, ts timestamp, field string, kind string, text string, item_id long"

    def deliver(part, *events):
        made = spark.createDataFrame([(i, 1, 1, second, field, kind, "", None) for i, second, field, kind in events],
                                     schema.replace("ts timestamp", "ts long"))
        made.withColumn("ts", F.timestamp_seconds("ts")).coalesce(1).write.parquet(f"{tmp_path}/source/part={part}")

    def emitted():
        got = event_streams.debounce_stream(spark, f"{tmp_path}/source/*", f"{tmp_path}/state", delay_s=10.0)
        return sorted(row.event_id for row in got.collect())

    deliver(1, (1, 100, "Task", "click"), (2, 200, None, "reset"))
    assert emitted() == [1]
    deliver(2, (3, 150, "Task", "click"), (4, 195, "Task", "click"), (1, 100, "Task", "click"))
    assert emitted() == [1, 4]


def test_small_files_share_a_batch(spark, data_dir, tmp_path):
    logins = spark.read.parquet(os.path.join(data_dir, "sf0.001", "logins.parquet"))
    logins.repartition(5).write.parquet(f"{tmp_path}/source")
    state = event_streams.run_user_space_stream(spark, f"{tmp_path}/source", f"{tmp_path}/state")
    assert state.tables.last_batch() == 0


def test_history_batches_store_only_their_own_picks(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    inputs.saves(spark, base).repartition(3).write.parquet(f"{tmp_path}/source")
    state = history_stream.run_history_stream(spark, f"{tmp_path}/source", f"{tmp_path}/state", max_files=1)
    assert state.tables.last_batch() == 2
    stored = state.tables.appended("picked").agg(F.sum("picks")).first()[0]
    assert stored == inputs.selections(spark, base).count()


def test_quarantine_remembers_invalid_saves_only(spark, tmp_path):
    # Made-up saves: the second has no records; both arrive twice.
    schema = FORM_SAVES.simpleString()
    made = [(1, datetime(2026, 3, 1), 7, 1, []), (2, datetime(2026, 3, 1), 7, 1, None)]
    source, root = str(tmp_path / "source"), str(tmp_path / "state")
    for part in (1, 2):
        spark.createDataFrame(made, schema).write.parquet(f"{source}/part={part}")
        found = history_stream.quarantine_stream(spark, source + "/*", root)
        assert [(row["save_id"], row["reason"]) for row in found.collect()] == [(2, "null_records")]
    state = spark.read.format("statestore").load(f"{root}/checkpoint")
    assert [row["save_id"] for row in state.select("key.save_id").collect()] == [2]
