"""Refreshing the threat model."""

from __future__ import annotations

from conftest import data_dir

from trafficlens.operators import model as mdl
from trafficlens.plans import refresh
from trafficlens.plans.model import model_accuracy, saved_model


def test_the_better_model_goes_into_service(spark):
    folder = data_dir("sf0.001")
    rows = {r["test_set"]: r for r in refresh.model_refresh(spark, folder).collect()}
    assert set(rows) == {"training_rows", "events"}
    accuracy = model_accuracy(spark, folder).first()
    assert (rows["training_rows"]["test_rows"], rows["training_rows"]["current_correct"]) == (accuracy["test_rows"], accuracy["correct"])
    total = lambda name: sum(r[f"{name}_correct"] for r in rows.values())
    better = "candidate" if total("candidate") > total("current") else "current"
    assert {r["deployed"] for r in rows.values()} == {better}
    tests = refresh.labelled_rows(spark, folder).where("is_test")
    right = mdl.predict_rows(refresh.model_in_service(spark, folder), tests).where("prediction = label").count()
    assert right == total(better)


def test_even_models_and_empty_sets(spark):
    model = saved_model(spark, data_dir("sf0.001"))
    tests = refresh.labelled_rows(spark, data_dir("sf0.001")).where("is_test AND test_set = 'events'")
    found = {r["test_set"]: tuple(r)[1:] for r in refresh.compare_models(model, model, tests).collect()}
    assert found["training_rows"] == (0, 0, 0) and found["events"][1] == found["events"][2] > 0


def test_messages_are_parsed_once(spark, monkeypatch):
    fit, read = refresh.mdl.fit_forest, []
    monkeypatch.setattr(refresh.mdl, "fit_forest", lambda rows, **settings: read.extend(rows.inputFiles()) or fit(rows, **settings))
    refresh.model_refresh(spark, data_dir("sf0.001"))
    assert read and not any("access_messages" in file for file in read)
