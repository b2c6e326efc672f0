"""Physical plans: no cartesian products, no row-at-a-time Python, filters reach the scan."""

import os

import pandas as pd
from pyspark.sql import functions as F
from pickwise.operators import text as tx
from pickwise.operators.order import with_global_rank
from pickwise.plans import history_jobs, inputs, suggest_jobs
from pickwise.session import ensure_settings


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_autocomplete_plan(spark, data_dir, capsys):
    plan = _plan(suggest_jobs.answered(spark, os.path.join(data_dir, "sf0.001")), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_history_as_of_pushes_time_filter(spark, data_dir, capsys):
    plan = _plan(inputs.saves(spark, os.path.join(data_dir, "sf0.001"), before=history_jobs.DEFAULT_CUTOFF), capsys)
    assert "PushedFilters: [IsNotNull(saved_at), LessThan(saved_at," in plan


def _moved(plan):
    """The steps of a plan that send rows to other tasks."""
    return [step for step in plan.split("\n\n") if ") Exchange\n" in step]


def test_grams_are_not_moved(spark, data_dir, capsys):
    vectors = suggest_jobs.tfidf_vectors(spark, os.path.join(data_dir, "sf0.001"))
    assert vectors.columns == ["catalog_id", "entity", "name_lc", "gram", "weight"]
    moved = _moved(_plan(vectors, capsys))
    assert moved and not any("gram" in step for step in moved)


def test_ranked_rows_are_not_moved(spark, data_dir, capsys):
    moved = _moved(_plan(suggest_jobs.answered(spark, os.path.join(data_dir, "sf0.001")), capsys))
    assert moved and not any("is_predicted" in step or "display_text" in step for step in moved)


def test_stored_models_are_not_broadcast(spark, tmp_path, capsys):
    # Grams take few bytes where they are stored and many once they are in memory.
    names = spark.range(20).selectExpr("'a' as catalog_id", "'x' as entity", "id as pos", "concat('name ', id) as name")
    tx.fit_idf(names).write.parquet(f"{tmp_path}/idf")
    idf = spark.read.parquet(f"{tmp_path}/idf")
    tx.tfidf_vectors(names, idf).write.parquet(f"{tmp_path}/weights")
    texts = names.selectExpr("catalog_id", "entity", "'name' as q", "name as name_lc")
    scores = tx.score_texts(texts, tx.text_vectors(texts, idf), spark.read.parquet(f"{tmp_path}/weights"))
    steps = [step for step in _plan(scores, capsys).split("\n\n") if ") BroadcastExchange\n" in step]
    assert not any("gram" in step for step in steps)
    assert scores.filter("score > 0").count() == 20


def test_python_workers_get_rows_by_size(spark):
    ensure_settings(spark)

    @F.pandas_udf("long")
    def batch_size(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), F.lit(20_000)).alias("text"))
    assert texts.agg(F.count("*")).first()[0] == 300
    assert texts.select(batch_size("text").alias("size")).agg(F.max("size")).first()[0] < 2 << 20


def test_lists_lie_in_as_many_partitions_as_shuffles_make(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "96")
    try:
        assert tx.list_tasks(spark.range(1)) == 96
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_only_narrow_rows_are_stored_to_order_saves(spark, data_dir, capsys):
    plan = _plan(inputs.selections(spark, os.path.join(data_dir, "sf0.001")), capsys)
    stored = [step for step in plan.split("\n\n") if ") Scan ExistingRDD" in step.strip().split("\n")[0]]
    assert stored and not any("snapshot" in step or "records" in step for step in stored)


def test_ranks_leave_room_for_sizes(spark):
    rows = spark.range(40).select("id", (F.col("id") % 3 + 1).cast("int").alias("size"))
    ranks = dict(with_global_rank(rows, ["id"], size="size").select("id", "rank").collect())
    taken = [1 + sum(i % 3 + 1 for i in range(n)) for n in range(40)]
    assert [ranks[n] for n in range(40)] == taken
