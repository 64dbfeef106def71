"""Jobs that prepare training data, fit, evaluate, save and export the threat forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.formatting import percent
from trafficlens.operators import events as ev
from trafficlens.operators import model as mdl
from trafficlens.plans.common import attach_one_row, dataset_path, path_exists, prepare, version_path
from trafficlens.schemas import FEATURES as FEATURE_ORDER
from trafficlens.sources import tables

_LOADED: dict[str, PipelineModel] = {}

# DuckDB SQL statements over the ``training_rows`` table, used as independent checks.

# SQL: rows with all three features and the label.
TRAINING_TABLE_SQL = """
SELECT row_id, response_size, latency_ms, is_error, label FROM training_rows
WHERE row_id IS NOT NULL AND response_size IS NOT NULL AND latency_ms IS NOT NULL
  AND is_error IS NOT NULL AND label IS NOT NULL
"""

# SQL: the rows the training table leaves out, with the reason and the null columns.
TRAINING_ROWS_REJECTS_SQL = """
SELECT row_id,
       CASE WHEN label IS NULL THEN 'null_label' ELSE 'null_feature' END AS reason,
       list_filter([CASE WHEN response_size IS NULL THEN 'response_size' END,
                    CASE WHEN latency_ms IS NULL THEN 'latency_ms' END,
                    CASE WHEN is_error IS NULL THEN 'is_error' END,
                    CASE WHEN label IS NULL THEN 'label' END], lambda x: x IS NOT NULL) AS null_columns
FROM training_rows
WHERE response_size IS NULL OR latency_ms IS NULL OR is_error IS NULL OR label IS NULL
"""

# SQL: the MD5 bucket and the test flag of every training-table row.
TRAIN_TEST_SPLIT_SQL = """
SELECT row_id, bucket, bucket < 20 AS is_test FROM (
  SELECT row_id, (('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket
  FROM training_rows
  WHERE row_id IS NOT NULL AND response_size IS NOT NULL AND latency_ms IS NOT NULL
    AND is_error IS NOT NULL AND label IS NOT NULL
)
"""


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "threat_model")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with all three features and the label; repeats kept."""
    prepare(spark)
    return mdl.training_table(tables.training_rows(spark, data_dir))


def training_rows_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows the training table leaves out, with the reason and null columns."""
    prepare(spark)
    return mdl.training_rejects(tables.training_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, bucket and is_test for every training-table row (80/20, seed 42)."""
    return mdl.with_split(training_table(spark, data_dir)).select("row_id", "bucket", "is_test")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.with_split(training_table(spark, data_dir))


def fit_on_train_rows(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The forest fitted on the training rows of the split."""
    return mdl.fit_forest(_split(spark, data_dir).where(~F.col("is_test")))


def model_training(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the forest on the train rows, save it (replacing any model at the path) and
    report split sizes and hold-out accuracy."""
    prepare(spark)
    path = model_path or default_model_path(spark, data_dir)
    split = _split(spark, data_dir)
    model = mdl.fit_forest(split.where(~F.col("is_test")))
    mdl.save_model(model, path)
    _LOADED[path] = model
    sizes = split.agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"),
    )
    acc = mdl.accuracy_summary(mdl.predict_rows(model, split.where("is_test"))).select("accuracy")
    return attach_one_row(sizes, acc).select(
        "train_rows", "test_rows", "accuracy", percent(F.col("accuracy"), 2).alias("accuracy_text")
    )


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model saved by ``model_training``; trains and saves it first if there is none.

    A model that is there but can't be loaded raises the error and stays as it is.
    """
    path = model_path or default_model_path(spark, data_dir)
    if path in _LOADED:
        return _LOADED[path]
    if not path_exists(spark, path):
        model_training(spark, data_dir, path).collect()
    _LOADED[path] = mdl.load_model(path)
    return _LOADED[path]


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest (100 trees, depth 3, seed 42) on the train rows; one row per tree
    with its node count, depth and leaf count, read from the fitted model's own node table."""
    prepare(spark)
    model = fit_on_train_rows(spark, data_dir)
    path = version_path(spark, data_dir, "forest_fit")
    mdl.save_model(model, path)
    nodes = forest_nodes(spark, path)
    return nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(F.col("is_leaf").cast("int")).alias("leaves"),
        F.max("depth").alias("depth"),
    )


def class_predictions(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Class and class-1 probability of every held-out training row."""
    prepare(spark)
    model = saved_model(spark, data_dir, model_path)
    test = _split(spark, data_dir).where("is_test")
    return mdl.predict_rows(model, test).select("row_id", "label", "probability", "prediction")


def model_accuracy(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Accuracy on the held-out rows, as a fraction and as two-decimal text."""
    return mdl.accuracy_summary(class_predictions(spark, data_dir, model_path))


def model_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted forest, load it back, and score every event with both."""
    prepare(spark)
    path = model_path or version_path(spark, data_dir, "round_trip_model")
    fitted = fit_on_train_rows(spark, data_dir)
    mdl.save_model(fitted, path)
    loaded = mdl.load_model(path)
    parsed = ev.parse_events(
        tables.access_messages(spark, data_dir), fields=("response_status", "response_size", "latency_ms")
    )
    feats = ev.with_features(parsed).select("event_id", "response_size", "latency_ms", "is_error")
    before = mdl.score_events(fitted, feats).withColumnRenamed("ml_score", "score_before").withColumnRenamed(
        "is_threat", "flag_before"
    )
    both = mdl.score_events(loaded, before).withColumnRenamed("ml_score", "score_after")
    return both.select(
        "event_id",
        "score_before",
        "score_after",
        (F.col("flag_before") == F.col("is_threat")).alias("same_flag"),
    )


def forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved forest's nodes: one row per node with its split or leaf prediction.

    Read from the model's own Parquet node table, so the export is exact and
    nothing walks the trees in the driver. A split sends a row left when
    ``feature <= threshold``; ``prediction`` is the class-1 share of the
    (bootstrap-weighted) training rows in the node. Node ids are pre-order, so
    each tree's root is node 0 and depth follows the child links, as deep as
    the model was allowed to grow.
    """
    max_depth = mdl.load_model(model_path).stages[-1].getMaxDepth()
    data = spark.read.parquet(f"{model_path}/stages/1_*/data")
    n = data.select("treeID", "nodeData.*")
    stats = F.col("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    internal = F.col("leftChild") >= 0
    feature_names = F.array(*[F.lit(f) for f in FEATURE_ORDER])
    nodes = n.select(
        F.col("treeID").alias("tree_id"),
        F.col("id").alias("node_id"),
        (~internal).alias("is_leaf"),
        F.when(internal, F.element_at(feature_names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(internal, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(internal, F.col("leftChild")).alias("left_child"),
        F.when(internal, F.col("rightChild")).alias("right_child"),
        F.when(total > 0, stats[1] / total).alias("prediction"),
        total.alias("weighted_rows"),
        F.col("impurity"),
        F.when(internal, F.col("gain")).alias("gain"),
    )
    edges = nodes.where(~F.col("is_leaf")).select(
        "tree_id", F.col("node_id").alias("parent"), F.explode(F.array("left_child", "right_child")).alias("node_id")
    )
    level = nodes.where(F.col("node_id") == 0).select("tree_id", "node_id", F.lit(0).alias("depth"))
    depths = level
    for d in range(1, max_depth + 1):
        level = edges.join(level.select("tree_id", F.col("node_id").alias("parent")), ["tree_id", "parent"]).select(
            "tree_id", "node_id", F.lit(d).alias("depth")
        )
        depths = depths.unionByName(level)
    return nodes.join(depths, ["tree_id", "node_id"]).select(
        "tree_id", "node_id", "depth", "is_leaf", "feature", "threshold", "left_child", "right_child",
        "prediction", "weighted_rows", "impurity", "gain",
    )


def forest_sql(spark: SparkSession, data_dir: str, model_path: str | None = None) -> str:
    """The saved forest's class-1 probability as one SQL expression over
    response_size, latency_ms and is_error, for scoring in any SQL engine.

    The whole node table goes into the text: 100 trees of depth 3 have at most 1,500 nodes.
    """
    prepare(spark)
    path = model_path or default_model_path(spark, data_dir)
    saved_model(spark, data_dir, path)
    nodes = forest_nodes(spark, path).collect()
    return mdl.forest_expression_sql([r.asDict() for r in nodes])


def model_tree_export(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved forest as a table of tree nodes."""
    prepare(spark)
    path = model_path or default_model_path(spark, data_dir)
    saved_model(spark, data_dir, path)
    return forest_nodes(spark, path)


def training_table_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training table from parsed events: label 1 for every sender label other than 'Normal'."""
    prepare(spark)
    parsed = ev.parse_events(
        tables.access_messages(spark, data_dir),
        fields=("response_status", "response_size", "latency_ms", "attack_type"),
    )
    feats = ev.with_features(parsed)
    return feats.where(
        ~F.col("is_corrupt")
        & F.col("response_size").isNotNull()
        & F.col("latency_ms").isNotNull()
        & F.col("attack_type").isNotNull()
    ).select(
        "event_id",
        "response_size",
        "latency_ms",
        "is_error",
        F.when(F.col("attack_type") == "Normal", 0).otherwise(1).alias("label"),
    )


def train_on_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the forest on event-labelled rows (split by event_id)."""
    prepare(spark)
    rows = mdl.with_split(training_table_from_events(spark, data_dir), id_col="event_id")
    model = mdl.fit_forest(rows.where(~F.col("is_test")), id_col="event_id")
    preds = mdl.predict_rows(model, rows.where("is_test"))
    sizes = rows.agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"),
    )
    quality = preds.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.col("prediction").cast("double")).alias("flagged_share"),
    )
    return attach_one_row(sizes, quality)
