"""Hand-worked cases of history, autocomplete and remaining-field prediction.

The catalog, selections and requests are small tables built here; names and
ids are made up for the test.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pickwise import schemas
from pickwise.operators import history as hist
from pickwise.operators import predict as pr
from pickwise.operators import requests as rq
from pickwise.operators import suggest as sg
from pickwise.operators import text as tx

CATALOG = [
    ("Activity", [(10, "Code Review"), (11, "Review"), (12, "Design Review Meeting"), (13, "Testing"), (14, "review")]),
    ("Allocation", [(20, "Apollo"), (21, "Borealis")]),
    ("Assignee", [(30, "Ana Diaz")]),
    ("Task", [(60, "Fix login")]),
]

SELECTIONS = [
    (1, 9, "Activity", 10, {"Activity": 10}),
    (2, 9, "Allocation", 20, {"Activity": 10, "Allocation": 20}),
    (3, 9, "Assignee", 30, {"Activity": 10, "Allocation": 20, "Assignee": 30}),
    (4, 10, "Allocation", 21, {"Allocation": 21}),
    (5, 10, "Activity", 12, {"Activity": 12, "Allocation": 21}),
    (6, 11, "Activity", 10, {"Activity": 10, "Allocation": None}),
    (7, 12, "Activity", 13, {"Activity": 13, "Allocation": 20, "Assignee": 99, "Task": 60}),
    (8, 12, "Activity", 11, {"Activity": 11, "Allocation": 20}),
]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("1", e, pos, i, n) for e, items in CATALOG for pos, (i, n) in enumerate(items)]
    return spark.createDataFrame(rows, schemas.CATALOG)


@pytest.fixture(scope="module")
def history(spark):
    rows = [(seq, seq, 0, datetime(2024, 1, 1, h), 1, 1, e, i, f"label {seq}", snap)
            for seq, h, e, i, snap in SELECTIONS]
    sel = spark.createDataFrame(
        rows, "seq long, save_id long, pos int, ts timestamp, user_id long, form_id long, entity string, "
              "item_id long, label string, snapshot map<string,bigint>")
    return hist.build_history(sel).cache()


def test_history_golden(history):
    rows = {r.item_id: r for r in history.filter(F.col("entity") == "Activity").collect()}
    assert history.count() == 7
    assert rows[10].use_count == 2 and rows[10].behaviour_id == 1
    assert rows[10].snapshot == {"Activity": 10, "Allocation": None}
    assert rows[10].last_ts == datetime(2024, 1, 1, 11)
    others = history.filter(~((F.col("entity") == "Activity") & (F.col("item_id") == 10))).collect()
    assert all(r.use_count == 1 for r in others)
    # Ids are gapless in order of first pick: the repeated pick of seq 6 takes no id.
    ids = {(r.entity, r.item_id): r.behaviour_id for r in history.collect()}
    assert ids == {("Activity", 10): 1, ("Allocation", 20): 2, ("Assignee", 30): 3, ("Allocation", 21): 4,
                   ("Activity", 12): 5, ("Activity", 13): 6, ("Activity", 11): 7}


def _requests(spark, cases):
    rows = [(n, datetime(2024, 2, 1), user, "1", 1, entity, text, state)
            for n, (user, entity, text, state) in enumerate(cases)]
    return spark.createDataFrame(rows, schemas.AUTOCOMPLETE_REQUESTS)


def _answers(spark, catalog, history, cases):
    valid = rq.with_context(rq.valid_requests(_requests(spark, cases)))
    picks = pr.predict_value(valid, history).select("request_id", F.col("item_id").alias("pick"))
    with_picks = valid.select("request_id", *sg.GROUP).join(picks, "request_id")
    idf = tx.fit_idf(catalog)
    out = sg.autocomplete(with_picks, catalog, idf, tx.tfidf_vectors(catalog, idf)).collect()
    result = {n: [] for n in range(len(cases))}
    for r in sorted(out, key=lambda r: (r.request_id, r.rank)):
        result[r.request_id].append(f"{r.item_id}*" if r.is_predicted else str(r.item_id))
    return result


AUTOCOMPLETE_CASES = [
    ((1, "Activity", "", "{}"), "10* 11 12 13 14"),
    ((1, "Activity", "", '{"Allocation":21}'), "12* 10 11 13 14"),
    ((1, "Activity", " REV ", '{"Allocation":"21"}'), "12* 11 14 10"),
    ((1, "Activity", "", '{"Allocation":20}'), "11* 10 12 13 14"),
    ((1, "Activity", "test", "{}"), "13"),
    ((2, "Activity", "e", "{}"), "10 11 12 13 14"),
    ((1, "activity", "", "{}"), ""),
    ((1, "Activity", "rev", '{"Allocation":999}'), "10* 11 14 12"),
    ((1, "Activity", "reveiw", "{}"), ""),
    ((1, "Activity", "", '{"Activity":12,"Allocation":"x","Assignee":null}'), "10* 11 12 13 14"),
    ((1, "Activity", "", '{"allocation":21}'), "10* 11 12 13 14"),
    ((1, "Activity", "", '{"Allocation":21.9}'), "12* 10 11 13 14"),
]


def test_autocomplete_golden(spark, catalog, history):
    answers = _answers(spark, catalog, history, [c for c, _ in AUTOCOMPLETE_CASES])
    for n, (_, expected) in enumerate(AUTOCOMPLETE_CASES):
        assert " ".join(answers[n]) == expected, (n, answers[n])


def test_scores_golden(spark, catalog):
    idf = tx.fit_idf(catalog)
    act = {r.gram: r.idf for r in idf.filter(F.col("entity") == "Activity").collect()}
    assert len(act) == 100
    assert act["re"] == pytest.approx(1.182322, abs=1e-6)
    assert act["ti"] == pytest.approx(1.693147, abs=1e-6)
    assert act["co"] == pytest.approx(2.098612, abs=1e-6)
    names = tx.tfidf_vectors(catalog, idf)
    texts = spark.createDataFrame([("1", "Activity", q) for q in ["rev", "reveiw", "test", "e"]],
                                  "catalog_id string, entity string, q string")
    pairs = texts.join(catalog.filter(F.col("entity") == "Activity").select(
        "catalog_id", "entity", F.lower("name").alias("name_lc")), ["catalog_id", "entity"])
    scores = {(r.q, r.name_lc): r.score for r in tx.score_texts(pairs, tx.text_vectors(texts, idf), names).collect()}
    expected = {"rev": [0.204818, 0.462910, 0.125710, 0.0, 0.462910],
                "test": [0.0, 0.0, 0.035275, 0.602705, 0.0], "e": [0.0] * 5}
    expected["reveiw"] = expected["rev"]
    names_lc = ["code review", "review", "design review meeting", "testing", "review"]
    for q, values in expected.items():
        for name, value in zip(names_lc, values):
            assert scores[(q, name)] == pytest.approx(value, abs=1e-6), (q, name)


PREDICTION_CASES = [
    (("Activity", 10), {"Allocation": 20, "Assignee": 30}),
    (("Allocation", 20), {"Activity": 13, "Task": 60}),
    (("activity", 10), {}),
    (("Task", 60), {"Activity": 13, "Allocation": 20}),
    (("Activity", 14), {}),
]


def test_remaining_fields_golden(spark, catalog, history):
    rows = [(n, datetime(2024, 2, 1), 1, "1", None, e, i, "{}") for n, ((e, i), _) in enumerate(PREDICTION_CASES)]
    triggers = spark.createDataFrame(rows, schemas.PREDICTION_REQUESTS)
    out = pr.predict_remaining_fields(triggers, history, catalog).collect()
    for n, (_, expected) in enumerate(PREDICTION_CASES):
        got = {r.entity: r.item_id for r in out if r.request_id == n}
        assert got == expected, (n, got)
