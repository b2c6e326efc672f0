"""Laws between jobs: merged batches, streams and batch jobs agree."""

import os
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F
from pickwise.operators import history as hist
from pickwise.plans import forms_jobs, history_jobs, suggest_jobs
from pickwise.plans.reference_sql import ORACLE_SQL
from pickwise.schemas import HISTORY, HISTORY_COLUMNS
from pickwise.streaming import event_streams, history_stream

SCALAR = [c for c in HISTORY_COLUMNS if c != "snapshot"]


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols, F.to_json("snapshot").alias("_s")).collect())


def test_merge_equals_rebuild(spark, base):
    full = history_jobs.rebuild_history(spark, base)
    cut = datetime(2026, 4, 15, tzinfo=timezone.utc)
    merged = history_jobs.merge_history(spark, base, cut)
    assert _rows(merged, SCALAR) == _rows(full, SCALAR)


def test_stream_history_equals_rebuild(spark, base):
    full = history_jobs.rebuild_history(spark, base)
    streamed = history_stream.stream_history(spark, base)
    assert _rows(streamed, SCALAR) == _rows(full, SCALAR)


def test_stream_history_survives_restart_and_repeats(spark, base, tmp_path):
    saves = spark.read.parquet(os.path.join(base, "form_saves.parquet"))
    src = str(tmp_path / "src")
    root = str(tmp_path / "state")
    # Late rows and repeated deliveries: the second file repeats part of the first.
    saves.filter(F.col("saved_at") >= "2026-04-15").write.parquet(src + "/part=1")
    history_stream.run_history_stream(spark, src + "/*", root)
    saves.write.mode("append").parquet(src + "/part=2")
    state = history_stream.run_history_stream(spark, src + "/*", root)
    export = spark.read.parquet(os.path.join(base, "behaviour_export.parquet"))
    from pickwise.operators.history import import_behaviour_export

    got = state.materialize(import_behaviour_export(export))
    assert _rows(got, SCALAR) == _rows(history_jobs.rebuild_history(spark, base), SCALAR)


def test_stream_events_equal_batch(spark, base):
    cols = ["event_id", "tab_id", "user_id", "ts", "entity", "item_id", "label"]
    batch = forms_jobs.progressive_snapshots(spark, base)
    stream = event_streams.stream_progressive_snapshots(spark, base)
    assert _rows(stream, cols) == _rows(batch, cols)
    assert sorted(map(tuple, event_streams.stream_debounce_keystrokes(spark, base).collect())) == sorted(
        map(tuple, forms_jobs.debounce_keystrokes(spark, base).collect()))


JOBS = {"save_rejects": history_jobs.save_rejects, "request_rejects": suggest_jobs.request_rejects}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_reference_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ["form_saves", "autocomplete_requests"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    expected = sorted(tuple(r) for r in con.execute(ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(r) for r in JOBS[name](spark, base).collect())
    assert len(got) == len(expected)
    assert [r[:2] + r[3:] for r in got] == [r[:2] + r[3:] for r in expected] if name == "save_rejects" else got == expected


def test_daily_replay_resumes_and_equals_rebuild(spark, base, tmp_path):
    # Three days of the stored saves in a folder of their own; at first only two of them are there.
    sub, root = str(tmp_path / "tables"), str(tmp_path / "replay")
    saves = spark.read.parquet(os.path.join(base, "form_saves.parquet"))
    two_days = (F.col("saved_at") >= "2026-03-01") & (F.col("saved_at") < "2026-03-03")
    third_day = (F.col("saved_at") >= "2026-03-03") & (F.col("saved_at") < "2026-03-04")
    saves.filter(two_days).write.parquet(sub + "/form_saves.parquet")
    spark.read.parquet(os.path.join(base, "behaviour_export.parquet")).write.parquet(sub + "/behaviour_export.parquet")
    first = _rows(history_jobs.replay_days(spark, sub, root), SCALAR)
    assert first == _rows(history_jobs.rebuild_history(spark, sub), SCALAR)

    # A run that stopped while it wrote the third day leaves unpublished files.
    spark.range(5).write.parquet(root + "/days/v=000002")
    saves.filter(third_day).write.mode("append").parquet(sub + "/form_saves.parquet")
    expected = _rows(history_jobs.rebuild_history(spark, sub), SCALAR)
    assert _rows(history_jobs.replay_days(spark, sub, root), SCALAR) == expected != first
    assert _rows(history_jobs.replay_days(spark, sub, root), SCALAR) == expected

    # Each day's state can still be read.
    assert _rows(history_jobs.replayed_history(spark, root, date(2026, 3, 2)), SCALAR) == first
    day_one = history_jobs.history_as_of(spark, sub, datetime(2026, 3, 2, tzinfo=timezone.utc))
    assert _rows(history_jobs.replayed_history(spark, root, date(2026, 3, 1)), SCALAR) == _rows(day_one, SCALAR)


def test_daily_replay_of_all_days_equals_rebuild(spark, base):
    assert _rows(history_jobs.replay_saves_daily(spark, base), SCALAR) == _rows(history_jobs.rebuild_history(spark, base), SCALAR)


def test_daily_changes_read_the_selections_once(spark):
    day = [datetime(2026, 3, d, 12, tzinfo=timezone.utc) for d in (1, 2, 3)]
    stored = spark.createDataFrame([(1, 1, "Activity", 7, "old", {"Activity": 7}, 5, day[0], 3, 4)], HISTORY)
    picks = [(1, 7, day[0]), (2, 8, day[0]), (3, 7, day[2]), (4, 9, day[1]), (5, 8, day[2]), (6, 8, day[2])]
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(user):
        read.add(1)
        return user

    selections = spark.createDataFrame(picks, "seq long, item_id long, ts timestamp").select(
        "*", F.lit(1).cast("long").alias("user_id"), F.lit(1).cast("long").alias("form_id"), F.lit("Activity").alias("entity"),
        F.concat(F.lit("pick "), "seq").alias("label"), F.create_map(F.lit("Activity"), "item_id").alias("snapshot"))
    changes = hist.daily_changes(stored, selections.withColumn("user_id", counted("user_id")), id_floor=10)
    got = changes.select("item_id", F.dayofmonth("day"), "use_count", "behaviour_id", "last_seq", "label").collect()
    assert sorted(map(tuple, got)) == [
        (7, 1, 6, 3, 5, "pick 1"), (7, 3, 7, 3, 7, "pick 3"), (8, 1, 1, 11, 6, "pick 2"), (8, 3, 3, 11, 10, "pick 6"), (9, 2, 1, 12, 8, "pick 4")]
    assert read.value == len(picks)
