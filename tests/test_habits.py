"""Form templates, repaired values, the autofill backtest and the trained predictor, against brute force."""

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pickwise.operators import history as hist
from pickwise.operators import learned, predict, repair
from pickwise.plans import history_jobs, inputs, predict_jobs
from pickwise.schemas import FORM_FIELDS

HISTORY = ("user_id long, form_id long, entity string, item_id long, label string, snapshot map<string,bigint>, "
           "use_count long, last_ts timestamp, behaviour_id long, last_seq long")
NOW = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_templates_equal_all_closed_sets(spark, base):
    forms = defaultdict(list)
    for row in hist.valid_saves(inputs.saves(spark, base)).filter("size(records) > 0").collect():
        state = row["records"][-1]["formdata_snapshot"]
        pairs = frozenset((f, state[f]) for f in FORM_FIELDS if state.get(f) is not None)
        forms[row["user_id"], row["form_id"] or 1].append((pairs, row["saved_at"]))
    expected = set()
    for owner, saved in forms.items():
        tried = {frozenset(c) for pairs, _ in saved for n in range(2, 6) for c in combinations(pairs, n)}
        for wanted in tried:
            holding = [(pairs, t) for pairs, t in saved if wanted <= pairs]
            if len(holding) >= 3 and frozenset.intersection(*(pairs for pairs, _ in holding)) == wanted:
                text = ", ".join(f"{f}={dict(wanted)[f]}" for f in FORM_FIELDS if f in dict(wanted))
                expected.add((*owner, text, len(wanted), len(holding), max(t for _, t in holding)))
    assert expected
    assert {tuple(r) for r in history_jobs.form_templates(spark, base).collect()} == expected


def test_values_are_repaired_by_name(spark):
    rows = [
        (5, 1, "Activity", 1, " Plan ", {"Activity": 1, "Task": 1}, 2, NOW, 1, 10),  # now item 11, which is remembered too
        (5, 1, "Activity", 11, "Plan", {"Activity": 11}, 3, NOW, 2, 9),
        (5, 1, "Assignee", 2, "Twin", {"Activity": 1, "Assignee": 2}, 1, NOW, 3, 8),  # two items bear this name
        (5, 2, "Assignee", 3, "Ann", {"Activity": 1, "Assignee": 3}, 1, None, 4, 7),  # another form: activity 1 stays
        (5, 1, "Assignee", 4, None, None, 1, NOW, 5, 6),
        (6, 1, "Activity", 1, "Plan", {"Activity": 1}, 1, NOW, 6, 5)]  # no picklists
    items = [("5_a", "Activity", 0, 11, "Plan"), ("5_b", "Activity", 0, 11, "Plan"), ("5_a", "Assignee", 0, 21, "Twin"),
             ("5_a", "Assignee", 1, 22, "Twin"), ("5_a", "Assignee", 2, 23, "Ann"), ("5_a", "Assignee", 3, 24, "ann")]
    history = spark.createDataFrame(rows, HISTORY)
    catalog = spark.createDataFrame(items, "catalog_id string, entity string, pos int, item_id long, name string")
    once = repair.repair_history(history, catalog)
    got = {r["behaviour_id"]: (r["item_id"], r["label"], r["snapshot"], r["use_count"], r["last_seq"]) for r in once.collect()}
    assert got == {
        1: (11, " Plan ", {"Activity": 11, "Task": 1}, 5, 10), 3: (2, "Twin", {"Activity": 11, "Assignee": 2}, 1, 8),
        4: (23, "Ann", {"Activity": 1, "Assignee": 23}, 1, 7), 5: (4, None, None, 1, 6), 6: (1, "Plan", {"Activity": 1}, 1, 5)}
    assert sorted(map(repr, repair.repair_history(once, catalog).collect())) == sorted(map(repr, once.collect()))


def test_backtest_knows_only_earlier_saves(spark, base):
    got = defaultdict(dict)
    for r in predict_jobs.autofill_backtest(spark, base).collect():
        got[r["save_id"]][r["entity"]] = (r["predicted_id"], r["actual_id"])
    saves = hist.valid_saves(inputs.saves(spark, base)).filter("size(records) > 0").orderBy("saved_at", "save_id").collect()
    save = [s for s in saves if any(p for p, _ in got[s["save_id"]].values())][-20]
    first, last = save["records"][0], save["records"][-1]["formdata_snapshot"]
    trigger = first["selected_datatype"]
    asked = spark.createDataFrame([(1, save["user_id"], save["form_id"] or 1, trigger, first["selected_dataid"])],
                                  "request_id long, user_id long, form_id long, trigger_datatype string, trigger_dataid long")
    moment = hist.valid_saves(inputs.saves(spark, base)).filter(F.col("save_id") == save["save_id"]).select("saved_at")
    earlier = inputs.saves(spark, base).join(moment.withColumnRenamed("saved_at", "_cut"), F.col("saved_at") < F.col("_cut")).drop("_cut")
    known = hist.rebuild_history(inputs.export_rows(spark, base), hist.flatten_submissions(earlier))
    best = predict.best_snapshot(asked, known).first()["snapshot"]
    assert got[save["save_id"]] == {f: (best.get(f), last.get(f)) for f in FORM_FIELDS
                                    if first["formdata_snapshot"].get(f) is None and f.lower() != trigger.lower()}


def _picks(spark, rows):
    named = "save_id long, pos int, user_id long, form_id long, entity string, item_id long, snapshot map<string,bigint>, ts timestamp"
    return learned.as_picks(spark.createDataFrame(rows, named), F.lit(1).cast("long"))


def test_predictor_learns_which_statistic_to_trust(spark):
    # The assignee follows the activity for all users, whatever a user picks most.
    rows = [(n, 0, n % 7, 1, "Assignee", 100 + n % 3, {"Activity": n % 3, "assignee": 9}, NOW + timedelta(hours=n)) for n in range(90)]
    statistics = learned.count_statistics(_picks(spark, rows[:60]))
    trust = learned.learn_trust(statistics, _picks(spark, rows[60:]))
    asked = [(1, 0, 1, 1, "Assignee", 0, {"Activity": 2}, NOW), (2, 0, 99, 1, "Assignee", 0, {"Activity": 1}, NOW),
             (3, 0, 99, 1, "Assignee", 0, None, NOW), (4, 0, 1, 1, "Unseen", 0, {"Activity": 1}, NOW)]
    got = {r["save_id"]: r["learned_id"] for r in learned.predict(_picks(spark, asked), statistics, trust, ["save_id"]).collect()}
    assert got[1] == 102 and got[2] == 101 and got[3] in (100, 101, 102) and 4 not in got


def test_predictor_beats_the_rule_on_later_picks(spark, base):
    rows = predict_jobs.learned_picks(spark, base).collect()
    assert len({(r["save_id"], r["pos"]) for r in rows}) == len(rows)
    right = {c: sum(r[c] == r["item_id"] for r in rows) for c in ("rule_id", "learned_id")}
    assert right["learned_id"] > right["rule_id"]
