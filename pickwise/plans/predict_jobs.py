"""Remaining-field prediction, autofill and prediction-quality jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import as_of
from pickwise.operators import forms as fm
from pickwise.operators import history as hist
from pickwise.operators import learned
from pickwise.operators import predict as pr
from pickwise.operators.order import with_global_rank
from pickwise.plans import inputs
from pickwise.plans.inputs import DEFAULT_CUTOFF, ts_literal
from pickwise.plans.store import VersionedTable
from pickwise.schemas import FORM_FIELDS
from pickwise.session import new_run_dir


def _triggers(spark: SparkSession, base: str) -> DataFrame:
    return pr.normalize_triggers(inputs.prediction_requests(spark, base))


def match_trigger(spark: SparkSession, base: str) -> DataFrame:
    """History rows whose snapshot holds each request's trigger value."""
    return pr.match_trigger(_triggers(spark, base), inputs.history(spark, base))


def best_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per prediction request: the fullest, most used, most recent matching snapshot."""
    return pr.best_snapshot(_triggers(spark, base), inputs.history(spark, base))


def resolve_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Winning snapshots unpivoted into named predicted fields."""
    return predict_remaining_fields(spark, base)


def predict_remaining_fields(spark: SparkSession, base: str, history: DataFrame | None = None) -> DataFrame:
    """Predicted fields, ids and names for every prediction request, in one pass."""
    history = inputs.history(spark, base) if history is None else history
    return pr.predict_remaining_fields(_triggers(spark, base), history, inputs.catalog(spark, base))


def _filled(spark: SparkSession, base: str, history: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests = inputs.prediction_requests(spark, base)
    predictions = predict_remaining_fields(spark, base, history)
    states = requests.select("request_id", fm.parse_state().alias("state"))
    return requests, predictions, fm.fill_empty_fields(states, predictions)


def fill_empty_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every request's form state with predictions applied to its empty form fields."""
    return _filled(spark, base)[2]


def autofill_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Selections to save for every applied prediction."""
    requests, predictions, merged = _filled(spark, base)
    return fm.autofill_feedback(requests, merged, predictions)


def autofill_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Predict, apply to empty fields, and save the applied values into a new history version."""
    history = inputs.history(spark, base)
    requests, predictions, merged = _filled(spark, base, history)
    feedback = fm.autofill_feedback(requests, merged, predictions)
    root = new_run_dir(spark, "autofill_round_trip")
    VersionedTable(spark, f"{root}/feedback").write(feedback)
    field_order = F.array_position(F.array(*[F.lit(f) for f in FORM_FIELDS]), F.col("entity"))
    batch = with_global_rank(feedback.withColumn("_field_order", field_order),
                             ["ts", "request_id", "_field_order"], name="seq")
    table = VersionedTable(spark, f"{root}/history")
    table.write(history)
    issued = hist.max_of(inputs.export_rows(spark, base), "behaviour_id")
    table.write(hist.merge_history(table.read(), batch, id_floor=issued))
    return table.read()


def prediction_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per trigger field: requests, matched snapshots, requests predicted and fields predicted."""
    history = inputs.history(spark, base)
    triggers = _triggers(spark, base)
    matched = pr.best_snapshot(triggers, history).select("request_id").withColumn("_m", F.lit(1))
    fields = pr.predict_remaining_fields(triggers, history, inputs.catalog(spark, base)).groupBy(
        "request_id").agg(F.count(F.lit(1)).alias("_f"))
    joined = triggers.select("request_id", "trigger_datatype").join(matched, "request_id", "left").join(
        fields, "request_id", "left")
    return joined.groupBy("trigger_datatype").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_m").alias("matched"),
        F.count("_f").alias("predicted"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("fields"),
    )


def held_out_picks(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Selections saved at or after ``cutoff`` with ``rule_id``, the value predicted from earlier history, and its source."""
    training = inputs.history(spark, base, before=cutoff)
    held = inputs.selections(spark, base).filter(F.col("ts") >= ts_literal(cutoff)).withColumn("request_id", F.col("seq")).checkpoint(eager=True)
    as_requests = held.select(
        "request_id", "user_id", "form_id", F.col("entity").alias("entity_type"),
        F.map_filter("snapshot", lambda k, v: v.isNotNull() & (k != F.col("entity"))).alias("context"),
    )
    predicted = pr.predict_value(as_requests, training).withColumnRenamed("item_id", "rule_id")
    return held.join(predicted, "request_id")


def held_out_predictions(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Held-out selections (saved at or after ``cutoff``) and whether the value predicted from earlier history was right."""
    return held_out_picks(spark, base, cutoff).select(
        "request_id", "user_id", F.col("entity").alias("entity_type"), "source",
        F.coalesce(F.col("rule_id") == F.col("item_id"), F.lit(False)).alias("_hit"))


def prediction_accuracy(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per user: held-out selections, correct predictions and their share in percent."""
    scored = held_out_predictions(spark, base, cutoff)
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_hit").alias("hits")
    ).withColumn("pct", F.col("hits") * 100.0 / F.col("n"))


def accuracy_by_field(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per field: held-out rows and hits by the rule that made the prediction."""
    scored = held_out_predictions(spark, base, cutoff)
    return scored.groupBy(F.col("entity_type").alias("entity")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("source") == "context").alias("context_n"),
        F.count_if((F.col("source") == "context") & F.col("_hit")).alias("context_hits"),
        F.count_if(F.col("source") == "popular").alias("popular_n"),
        F.count_if((F.col("source") == "popular") & F.col("_hit")).alias("popular_hits"),
        F.count_if(F.col("source").isNull()).alias("none_n"),
    )


def autofill_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per save and field still empty after its first pick: the value autofill would have set then, and the one saved.

    Autofill knows only what was saved before. The rows are written as a table, beside a report
    that counts per field how many values were predicted and how many of them were right.
    """
    versions = as_of.history_versions(inputs.export_rows(spark, base), inputs.selections(spark, base)).checkpoint(eager=True)
    first, last = F.get("records", F.lit(0)), F.element_at("records", -1)
    forms = hist.valid_saves(inputs.saves(spark, base)).filter(F.size("records") > 0).select(
        F.col("save_id").alias("request_id"), "user_id", F.coalesce("form_id", F.lit(1).cast("long")).alias("form_id"),
        F.col("saved_at").alias("at"), first["selected_datatype"].alias("trigger_datatype"),
        first["selected_dataid"].alias("trigger_dataid"), first["formdata_snapshot"].alias("_start"),
        last["formdata_snapshot"].alias("_end"))
    best = as_of.best_snapshot_as_of(forms, versions)
    open_fields = forms.join(best, "request_id", "left").withColumn("entity", F.explode(F.array(*map(F.lit, FORM_FIELDS)))).filter(
        F.try_element_at("_start", F.col("entity")).isNull() & (F.lower("entity") != F.lower("trigger_datatype")))
    root = new_run_dir(spark, "autofill_backtest")
    table = VersionedTable(spark, f"{root}/fields")
    table.write(open_fields.select(
        F.col("request_id").alias("save_id"), "entity", F.try_element_at("snapshot", F.col("entity")).alias("predicted_id"),
        F.try_element_at("_end", F.col("entity")).alias("actual_id")))
    VersionedTable(spark, f"{root}/report").write(table.read().groupBy("entity").agg(
        F.count(F.lit(1)).alias("open"), F.count("predicted_id").alias("predicted"),
        F.count_if(F.col("predicted_id") == F.col("actual_id")).alias("right")))
    return table.read()


def train_picks(spark: SparkSession, base: str, root: str, cutoff: datetime, trial: timedelta) -> None:
    """Train the predictor on the export and all picks before ``cutoff``, and store it below ``root``.

    How far to trust a statistic is learned from the last ``trial`` before ``cutoff``.
    """
    exported = learned.as_picks(inputs.export_rows(spark, base).withColumnRenamed("last_ts", "ts"), F.col("use_count"))
    saved = learned.as_picks(inputs.selections(spark, base, before=cutoff), F.lit(1).cast("long"))
    columns = ["user_id", "form_id", "entity", "item_id", "ts", "uses", "context"]
    saved, split = saved.select(*columns).checkpoint(eager=True), ts_literal(cutoff - trial)
    exported = exported.select(*columns)
    earlier = learned.count_statistics(exported.unionByName(saved.filter(F.col("ts") < split)))
    VersionedTable(spark, f"{root}/trust").write(learned.learn_trust(earlier, saved.filter(F.col("ts") >= split)))
    VersionedTable(spark, f"{root}/statistics").write(learned.count_statistics(exported.unionByName(saved)))


def learned_picks(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF, trial: timedelta = timedelta(days=20)) -> DataFrame:
    """Every pick from ``cutoff`` on, with the value that the service's rule and the trained predictor expected.

    The rows are written as a table, beside a report of how many each of the two got right.
    """
    root = new_run_dir(spark, "learned_picks")
    train_picks(spark, base, root, cutoff, trial)
    statistics, trust = (VersionedTable(spark, f"{root}/{name}").read() for name in ("statistics", "trust"))
    held = held_out_picks(spark, base, cutoff).checkpoint(eager=True)
    row_id = ["save_id", "pos"]
    expected = learned.predict(learned.as_picks(held, F.lit(1)), statistics, trust, row_id)
    table = VersionedTable(spark, f"{root}/picks")
    table.write(held.join(expected, row_id, "left").select(*row_id, "user_id", "entity", "item_id", "rule_id", "learned_id"))
    VersionedTable(spark, f"{root}/report").write(table.read().agg(F.count(F.lit(1)).alias("picks"), *[
        F.avg(F.coalesce(F.col(c) == F.col("item_id"), F.lit(False)).cast("int")).alias(f"{c}_right") for c in ("rule_id", "learned_id")]))
    return table.read()
