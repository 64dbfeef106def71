"""Refresh the threat model with labelled traffic, and put it into service only if it is better."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import model as mdl
from trafficlens.plans.common import dataset_path, prepare, version_path
from trafficlens.plans.model import saved_model, training_table, training_table_from_events
from trafficlens.schemas import FEATURES
from trafficlens.sources.current import read_current, replace_current
from trafficlens.sources.sinks import replace_and_read

CURRENT, CANDIDATE = "current", "candidate"


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training rows and the events that senders labelled, each split by its own id."""
    rows = mdl.with_split(training_table(spark, data_dir)).withColumn("test_set", F.lit("training_rows"))
    events = mdl.with_split(training_table_from_events(spark, data_dir), id_col="event_id").withColumn("test_set", F.lit("events"))
    columns = ["row_id", *FEATURES, "label", "is_test", "test_set"]
    return rows.select(columns).unionByName(events.withColumnRenamed("event_id", "row_id").select(columns))


def compare_models(current: PipelineModel, candidate: PipelineModel, tests: DataFrame) -> DataFrame:
    """For each of both test sets, how many rows it has and how many each model gets right; an empty set has zeros."""
    judged = mdl.predict_rows(current, tests).withColumn("current_right", F.col("prediction") == F.col("label")).drop("probability", "prediction")
    judged = mdl.predict_rows(candidate, judged).withColumn("candidate_right", F.col("prediction") == F.col("label"))
    counts = judged.groupBy("test_set").agg(
        F.count("*").alias("test_rows"), F.count_if("current_right").alias("current_correct"), F.count_if("candidate_right").alias("candidate_correct")
    )
    sets = tests.sparkSession.range(1).select(F.explode(F.array(F.lit("training_rows"), F.lit("events"))).alias("test_set"))
    return sets.join(counts, "test_set", "left").fillna(0)


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a candidate on the prepared rows and the labelled traffic together, and compare it with the current model.

    Both predict the same held-out rows. The one with more right answers goes into service, the current one if they are
    even. It is saved in a folder of its own before ``model_in_service`` finds it, so a failure changes nothing.
    """
    prepare(spark)
    # Stored, since the fit and the comparison read it several times.
    rows = replace_and_read(labelled_rows(spark, data_dir), version_path(spark, data_dir, "refresh_rows"))
    current, candidate = saved_model(spark, data_dir), mdl.fit_forest(rows.where("NOT is_test"))
    counts = replace_and_read(compare_models(current, candidate, rows.where("is_test")), version_path(spark, data_dir, "model_refresh"))
    better = counts.agg(F.sum("candidate_correct") > F.sum("current_correct")).first()[0]
    path = version_path(spark, data_dir, "refreshed_model")
    mdl.save_model(candidate if better else current, path)
    replace_current(spark.range(1).select(F.lit(path).alias("path")), dataset_path(spark, data_dir, "model_in_service"))
    return counts.withColumn("deployed", F.lit(CANDIDATE if better else CURRENT))


def model_in_service(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model that the last refresh chose; without one, the model of the training job."""
    chosen = read_current(spark, dataset_path(spark, data_dir, "model_in_service"), "path string").first()
    return saved_model(spark, data_dir, chosen and chosen["path"])
