"""The model of attack types, its history of addresses, and the search for many patterns."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import data_dir, rows_as_tuples
from pyspark.sql import functions as F

from trafficlens.functions.patterns import contains_any
from trafficlens.operators import attack_types as at
from trafficlens.operators import forest as fo
from trafficlens.operators.model import with_split
from trafficlens.plans import attack_types as plans


def test_attacks_are_told_apart(spark):
    pairs = rows_as_tuples(plans.attack_type_model(spark, data_dir("sf0.01")), ["sender_label", "predicted_label"])
    for label, least in ((at.DDOS, 0.95), (at.BRUTE_FORCE, 0.8), (at.SQLI, 0.65)):
        right = pairs.count((label, label))
        assert right >= least * sum(sender == label for sender, _ in pairs)
        assert right >= 0.9 * sum(predicted == label for _, predicted in pairs)
    named = plans.named_attacks(spark, data_dir("sf0.01"))
    assert named.where("predicted_label = 'Normal'").count() == 0 and named.count() > sum(p != at.NORMAL for _, p in pairs)


def test_renamed_addresses_change_no_prediction(spark):
    events = plans.described_events(spark, data_dir("sf0.001")).where(F.col("attack_type").isin(*at.CLASSES)).drop(*at.HISTORY_SIGNS)

    def predictions(events):
        rows = with_split(at.with_history(events), id_col="event_id")
        model = at.fit_attack_types(rows.where("NOT is_test"), num_trees=5)
        return set(rows_as_tuples(at.predict_attack_types(model, rows), ["event_id", "predicted_label"]))

    assert predictions(events) == predictions(events.withColumn("source_ip", F.md5("source_ip")))


def test_history_counts_whole_slices_before_the_event(spark):
    rng = random.Random(5)
    # Made-up events; some have no address or no time, and several share one second.
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, *range(0, 900, 7)]), *(rng.randint(0, 1) for _ in range(5))) for i in range(300)]
    schema = "event_id long, source_ip string, second int, is_get int, is_root int, is_post int, is_login int, is_unauthorized int"
    events = spark.createDataFrame(rows, schema).withColumn("event_time", F.timestamp_seconds("second"))
    found = {r[0]: r[1:] for r in rows_as_tuples(at.with_history(events), ["event_id", *at.HISTORY_SIGNS])}
    assert len(found) == len(rows)
    for event, ip, second, *_ in rows:
        before = [
            r for r in rows
            if None not in (ip, second, r[2]) and r[1] == ip and 1 <= second // 30 - r[2] // 30 <= 10
        ]
        assert found[event] == (len(before), sum(r[3] * r[4] for r in before), sum(r[5] * r[6] * r[7] for r in before))


def test_many_patterns_are_found_literally(spark):
    rng = random.Random(9)
    letters = "ab'\"\\.*+?()[]{}|^$#-% \nEQé😀"
    word = lambda most: "".join(rng.choice(letters) for _ in range(rng.randint(1, most)))
    texts = [None, "", "\\E", *(word(12) for _ in range(400))]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for patterns in ([], ["a"], ["a", "ab", "ab"], ["\\E", "\\Q"], [word(4) + word(4) for _ in range(5000)]):
        found = dict(rows_as_tuples(table.select("id", contains_any(F.col("text"), patterns).alias("found"))))
        for i, text in enumerate(texts):
            expected = (None if patterns else False) if text is None else any(p in text for p in patterns)
            assert found[i] == expected, (text, patterns[:5])


def test_named_attacks_use_the_events_that_training_has_described(spark, monkeypatch):
    folder = data_dir("sf0.001")
    plans.attack_type_model(spark, folder)
    monkeypatch.setattr(plans, "described_events", None)
    assert plans.named_attacks(spark, folder).count() > 0


def test_forest_does_not_depend_on_how_events_are_laid_out(spark, tmp_path):
    events = plans.described_events(spark, data_dir("sf0.001")).where(F.col("attack_type").isin(*at.CLASSES)).cache()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    forests = []
    for partitions in (3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        forests.append(at.fit_attack_types(events.repartition(partitions), num_trees=5))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    fo.save_forest(spark, forests[0], str(tmp_path / "forest"))
    saved = fo.load_forest(spark, str(tmp_path / "forest"))
    predictions = lambda forest: set(rows_as_tuples(at.predict_attack_types(forest, events), ["event_id", "predicted_label"]))
    first, *others = map(predictions, (*forests, saved))
    assert all(first == other for other in others)
    assert all(np.array_equal(a, b) for part in (0, 1) for a, b in zip(forests[0][part], forests[1][part]))


def test_forest_counts_every_row_and_cuts_where_sides_are_purest(spark):
    rng = random.Random(3)
    # Made-up rows of three classes; the class follows from both signs, and some labels are wrong.
    rows = [(i, a := rng.randint(-1, 400), b := rng.randint(0, 3), rng.randint(0, 2) if i % 20 == 0 else (a > 150) + (b > 1)) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, a int, b int, class int")
    ids = np.array([r[0] for r in table.select(F.xxhash64("id")).collect()]).view(np.uint64)
    forest = fo.grow_forest(table, ["a", "b"], F.col("class"), F.col("id"), 3, num_trees=4, max_depth=1, max_bins=16, seed=7)
    values, edges = np.array([r[1:3] for r in rows]).T, fo.bin_edges(table, ["a", "b"], 16)
    assert len(edges[0]) == 15 and len(edges[1]) == 3

    def impurity(labels, drawn):
        counts = np.bincount(labels, drawn, 3)
        return counts.sum() - (counts**2).sum() / max(counts.sum(), 1)

    labels = np.array([r[3] for r in rows])
    for tree in range(4):
        drawn = fo.draws(ids, tree, 7)
        assert 0.9 < drawn.mean() < 1.1
        above = lambda sign, cut: values[sign] > cut
        cost = lambda side: impurity(labels[side], drawn[side]) + impurity(labels[~side], drawn[~side])
        chosen = above(forest.signs[0][tree, 0], forest.cuts[0][tree, 0])
        assert np.isclose(cost(chosen), min(cost(above(sign, cut)) for sign in (0, 1) for cut in edges[sign]))
        for place, side in enumerate((~chosen, chosen)):
            counts = np.bincount(labels[side], drawn[side], 3)
            assert np.allclose(forest.shares[tree, place], counts / counts.sum())
    with pytest.raises(ValueError):
        fo.grow_forest(table.limit(0), ["a", "b"], F.col("class"), F.col("id"), 3, num_trees=4, max_depth=1, max_bins=16, seed=7)
