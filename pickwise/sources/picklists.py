"""Decoding stored picklist service responses.

A response body is JSON ``{"Body": <base64 of gzip of JSON {"Body": "<JSON
array as text>"}>}``. Spark has no gunzip expression, so one Arrow-batched
pandas UDF undoes base64, gzip and UTF-8 per value; all JSON handling stays
in Spark as VARIANT values. Every failure empties that one response and is
labelled with the first check it failed.
"""

from __future__ import annotations

import base64
import binascii
import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pickwise.functions.json import as_array, as_object, is_string, parse_json, v_get
from pickwise.functions.strings import ustrip


def _unpack_one(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        raw = gzip.decompress(base64.b64decode(text))
        return raw.decode("utf-8").strip()
    except (ValueError, binascii.Error, OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def _unpack_batch(texts: pd.Series) -> pd.Series:
    """base64 text -> gunzipped UTF-8 text with surrounding white space stripped, or null."""
    return texts.map(_unpack_one)


# Marked nondeterministic only as an optimizer barrier: filters on the decoded
# result must not be pushed below it, which would evaluate it twice.
unpack_payload = pandas_udf(_unpack_batch, StringType()).asNondeterministic()


def _strip_quotes(col: Column) -> Column:
    return ustrip(F.btrim(ustrip(col), F.lit('"')))


def spread_over_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """A scan of rows (of responses, if no ``keys`` are given) in at least as many partitions as there are cores.

    Decoding payloads or making grams costs processor time, so a few coarse files would leave
    cores idle. Their rows are dealt anew by ``keys``; a scan that is split far enough already is
    left as it is, so large inputs are worked on where they are read.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores, *(keys or ["response_id"]))


def with_decoded_items(responses: DataFrame) -> DataFrame:
    """Add ``items`` (array<variant>, null when the response yields nothing) and ``reason``.

    ``reason`` is the first failed check: status, empty_body, bad_payload,
    bad_inner_body, not_array or empty_array; null when items were decoded.
    """
    outer_body = responses.withColumn(
        "_body", F.try_variant_get(parse_json("body"), "$.Body", "variant"))
    body = F.col("_body")
    present = body.isNotNull() & (F.schema_of_variant(body) != "VOID")
    staged = outer_body.withColumn("_present", present).withColumn(
        "_text", F.when(is_string(body), v_get(body, "string")))
    staged = staged.withColumn("_clean", _strip_quotes(F.col("_text")))
    staged = staged.withColumn("_early", (
        F.when(F.col("status") != 200, "status")
        .when(F.col("_present") & F.col("_text").isNull(),
              F.when(_falsy_scalar(body), "empty_body").otherwise("bad_payload"))
        .when(~F.col("_present") | (F.length(F.coalesce("_clean", F.lit(""))) == 0), "empty_body")
    ))
    staged = staged.withColumn("_payload", F.when(F.col("_early").isNull(), unpack_payload("_clean")))
    staged = staged.withColumn("_envelope", parse_json("_payload"))
    staged = staged.withColumn("_inner", F.try_variant_get("_envelope", "$.Body", "variant"))
    staged = staged.withColumn("_inner_text", F.when(is_string(F.col("_inner")), v_get(F.col("_inner"), "string")))
    staged = staged.withColumn("_rows", as_array(parse_json("_inner_text")))
    reason = (
        F.when(F.col("_early").isNotNull(), F.col("_early"))
        .when(F.col("_payload").isNull() | F.col("_envelope").isNull(), "bad_payload")
        .when(as_object(F.col("_envelope")).isNull() | F.col("_inner_text").isNull()
              | (F.length("_inner_text") == 0), "bad_inner_body")
        .when(F.col("_rows").isNull(), "not_array")
        .when(F.size("_rows") == 0, "empty_array")
    )
    out = staged.withColumn("reason", reason).withColumn("items", F.when(F.col("reason").isNull(), F.col("_rows")))
    return out.drop("_body", "_present", "_text", "_clean", "_early", "_payload", "_envelope", "_inner",
                    "_inner_text", "_rows")


def _falsy_scalar(v: Column) -> Column:
    """A non-string outer Body that Python treats as false (0, false, [], {})."""
    t = F.schema_of_variant(v)
    return (
        ((t == "BOOLEAN") & ~v_get(v, "boolean"))
        | ((t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"))
           & (v_get(v, "double") == 0))
        | (t == "ARRAY<VOID>") | (t == "OBJECT<>")
        | (t.startswith("ARRAY") & (F.size(as_array(v)) == 0))
    )


def decode_picklists(responses: DataFrame) -> DataFrame:
    """One row per element of each response's inner array, objects or not.

    Columns: response_id, space_key, source, load_id, fetched_at, pos
    (0-based element index) and ``item`` (the element as VARIANT).
    """
    # A failed response has null items, which posexplode turns into no rows.
    return with_decoded_items(responses).select(
        "response_id", "space_key", "source", "load_id", "fetched_at",
        F.posexplode("items").alias("pos", "item"),
    ).withColumn("pos", F.col("pos").cast("int"))


def picklist_failures(responses: DataFrame) -> DataFrame:
    """Responses that yield no elements, with the first failed check."""
    return with_decoded_items(responses).filter(F.col("reason").isNotNull()).select(
        "response_id", "space_key", "source", "load_id", "reason"
    )


def decode_or_quarantine(responses: DataFrame) -> DataFrame:
    """Elements of the responses as JSON text, and one row with a ``reason`` for each response without any.

    Both come from one pass over the payloads; ``quarantined`` (0 or 1) tells them apart.
    """
    rows = with_decoded_items(responses).select(
        "response_id", "space_key", "source", "reason", F.posexplode_outer("items").alias("pos", "item"))
    return rows.select("response_id", "space_key", "source", F.col("pos").cast("int").alias("pos"),
                       F.to_json("item").alias("item"), "reason", F.col("reason").isNotNull().cast("int").alias("quarantined"))
