"""Answers as of a moment, stored state, picklist versions and similar names, against brute force."""

import base64
import gzip
import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pickwise.functions.strings import ustrip
from pickwise.operators import catalog as cat
from pickwise.plans import inputs, predict_jobs, suggest_jobs
from pickwise.schemas import RAW

LATE = datetime(2027, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def late(spark, base, tmp_path_factory):
    """The stored tables, with all requests made after the last save."""
    folder = str(tmp_path_factory.mktemp("late"))
    for name in ("form_saves", "behaviour_export", "picklist_responses", "autocomplete_requests", "prediction_requests"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        if "requested_at" in table.columns:
            table = table.withColumn("requested_at", F.lit(LATE))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=repr)


def test_late_requests_are_answered_as_usual(spark, base, late):
    assert rows(suggest_jobs.as_of_autocomplete(spark, late)) == rows(suggest_jobs.autocomplete(spark, base))


def test_similar_names_equal_all_scores(spark, base):
    got = rows(suggest_jobs.did_you_mean(spark, base))
    vectors = {}
    for row in suggest_jobs.tfidf_vectors(spark, base).collect():
        vectors.setdefault((row["catalog_id"], row["entity"], row["name_lc"]), {})[row["gram"]] = row["weight"]
    typed = {}
    for row in suggest_jobs.query_vectors(spark, base).collect():
        typed.setdefault(row["request_id"], {})[row["gram"]] = row["weight"]
    lists = {}
    for row in inputs.catalog(spark, base).withColumn("name_lc", F.lower("name")).collect():
        lists.setdefault((row["catalog_id"], row["entity"]), []).append(row)
    expected = []
    for request in inputs.autocomplete_requests(spark, base).filter(F.length(ustrip(F.col("query"))) > 0).collect():
        items = lists.get((request["space_key"], request["entity_type"]), [])
        if any(request["q"] in item["name_lc"] for item in items):
            continue
        weights, scored = typed.get(request["request_id"], {}), []
        for item in items:
            name = vectors.get((item["catalog_id"], item["entity"], item["name_lc"]), {})
            score = round(sum(weight * name.get(gram, 0.0) for gram, weight in weights.items()), 9)
            if score > 0:
                scored.append((-score, item["pos"], item["item_id"], item["name"]))
        expected += [(request["request_id"], k + 1, item, name, -score) for k, (score, _, item, name) in enumerate(sorted(scored))]
    assert got and [row[:4] for row in got] == [row[:4] for row in sorted(expected, key=repr)]


def response(response_id, hour, items, source="activity", status=200):
    """A made-up stored reply whose list is ``items``; None stands for a payload that can't be read."""
    inner = json.dumps({"Body": json.dumps([{"Id": k, "Name": name} for k, name in items])}) if items is not None else "{}"
    body = json.dumps({"Body": base64.b64encode(gzip.compress(inner.encode())).decode()})
    row = {"response_id": response_id, "load_id": response_id, "space_key": "7_db", "source": source, "status": status,
           "body": body, "fetched_at": datetime(2026, 3, 1, hour, tzinfo=timezone.utc)}
    return tuple(row[name] for name in RAW["picklist_responses"].names)


def test_versions_of_items(spark):
    replies = [
        response(1, 1, [(1, "One"), (2, "Two"), (1, "Again")]), response(2, 2, None), response(3, 3, [(1, " One "), (2, "Zwei")]),
        response(5, 4, []), response(4, 4, [(2, "Lost")]), response(6, 5, [(1, "One")]), response(7, 6, [(1, "One")], status=500),
        response(8, 6, [(9, "No")], source="unknown")]
    found = cat.catalog_versions(spark.createDataFrame(replies[::-1], RAW["picklist_responses"]))
    assert rows(found.select("item_id", "name", F.hour("valid_from"), F.hour("valid_to"))) == rows(spark.createDataFrame(
        [(1, "One", 1, 4), (2, "Two", 1, 3), (2, "Zwei", 3, 4), (1, "One", 5, None)], "a long, b string, c int, d int"))


def test_text_after_a_json_object_makes_no_snapshot(spark):
    texts = spark.createDataFrame([('{"Task": 1} x',), ('{"Task": 1}',)], "form_state string")
    states = texts.select(predict_jobs.fm.parse_state(), predict_jobs.hist.parse_snapshot_text(F.col("form_state"))).collect()
    assert [tuple(row) for row in states] == [(None, None), ({"Task": 1}, {"Task": 1})]
