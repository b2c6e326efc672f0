"""Shared derived inputs of the jobs: history, catalog and normalized requests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators.catalog import load_catalogs
from pickwise.operators.history import flatten_submissions, import_behaviour_export, rebuild_history
from pickwise.operators.requests import valid_requests, with_context
from pickwise.sources.picklists import spread_over_cores
from pickwise.sources.tables import read_table

# Default split between training history and held-out saves.
DEFAULT_CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def ts_literal(t: datetime):
    return F.lit(t).cast("timestamp")


def saves(spark: SparkSession, base: str, before: datetime | None = None,
          since: datetime | None = None) -> DataFrame:
    df = read_table(spark, base, "form_saves")
    if before is not None:
        df = df.filter(F.col("saved_at") < ts_literal(before))
    if since is not None:
        df = df.filter(F.col("saved_at") >= ts_literal(since))
    return df


def selections(spark: SparkSession, base: str, before: datetime | None = None) -> DataFrame:
    return flatten_submissions(saves(spark, base, before))


def export_rows(spark: SparkSession, base: str) -> DataFrame:
    return import_behaviour_export(read_table(spark, base, "behaviour_export"))


def history(spark: SparkSession, base: str, before: datetime | None = None) -> DataFrame:
    """The export followed by every valid save (before ``before`` when given)."""
    return rebuild_history(export_rows(spark, base), selections(spark, base, before))


def catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalog of every space's first load, materialised once per job.

    Decoding runs the payload UDF; the catalog feeds candidates, the IDF fit
    and the name vectors, so it is checkpointed rather than decoded per use.
    """
    return load_catalogs(spread_over_cores(read_table(spark, base, "picklist_responses"))).checkpoint(eager=True)


def autocomplete_requests(spark: SparkSession, base: str) -> DataFrame:
    """Valid autocomplete requests with their cleaned context."""
    return with_context(valid_requests(read_table(spark, base, "autocomplete_requests")))


def prediction_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prediction_requests")
