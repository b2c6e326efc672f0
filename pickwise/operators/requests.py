"""Validating requests and reducing a form state to a context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.json import as_object, lenient_bigint, parse_json
from pickwise.functions.strings import ustrip


def with_request_check(requests: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) as the service's request model would.

    A request needs a field, a text and a form state that parses as a JSON
    object (possibly empty).
    """
    state = as_object(parse_json("form_state"))
    reason = (
        F.when(F.col("entity_type").isNull(), "null_entity")
        .when(F.col("query").isNull(), "null_query")
        .when(F.col("form_state").isNull(), "null_state")
        .when(state.isNull(), "bad_state")
    )
    return requests.withColumn("_state", state).withColumn("reason", reason)


def request_rejects(requests: DataFrame) -> DataFrame:
    """Invalid autocomplete requests with the first reason."""
    return with_request_check(requests).filter(F.col("reason").isNotNull()).select("request_id", "user_id", "reason")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid autocomplete requests, normalized for answering.

    Adds ``q`` (typed text stripped and lower-cased), ``form_id`` defaulting
    to 1, and ``state`` (the form state as map<string,variant>).
    """
    checked = with_request_check(requests).filter(F.col("reason").isNull())
    return checked.select(
        "request_id",
        "requested_at",
        "user_id",
        "space_key",
        F.coalesce("form_id", F.lit(1).cast("long")).alias("form_id"),
        "entity_type",
        "query",
        F.lower(ustrip(F.col("query"))).alias("q"),
        F.col("_state").alias("state"),
    )


def with_context(valid: DataFrame) -> DataFrame:
    """Add ``context``: the form state reduced to the other fields' integer values.

    The requested field itself (exact case), nulls and values that do not
    convert to a 64-bit integer are dropped; unknown keys stay.
    """
    converted = F.transform_values("state", lambda k, v: lenient_bigint(v))
    context = F.map_filter(converted, lambda k, v: v.isNotNull() & (k != F.col("entity_type")))
    return valid.withColumn("context", context)


def clean_context(valid: DataFrame) -> DataFrame:
    """One row per kept (request, field, value) of each request's context."""
    return with_context(valid).select("request_id", F.explode("context").alias("field", "value"))
