"""The threat model: training table, reproducible split, forest fit, scoring.

The forest is MLlib's ``RandomForestClassifier`` inside a ``PipelineModel``
(feature assembly plus forest), so fitting is distributed and scoring runs in
the JVM on executors, for tables and streams alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.formatting import percent
from trafficlens.functions.rules import threat_flag
from trafficlens.schemas import FEATURES

TRAINING_COLUMNS = ("response_size", "latency_ms", "is_error", "label")

# Forest settings: 100 trees of depth 3, seed 42, one candidate feature per split.
NUM_TREES = 100
MAX_DEPTH = 3
SEED = 42
FEATURE_SUBSET = "1"
MAX_BINS = 256


def training_table(rows: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows with every feature and the label present; repeats kept as they are."""
    cond = F.col(id_col).isNotNull()
    for c in TRAINING_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond).select(id_col, *TRAINING_COLUMNS)


def training_rejects(rows: DataFrame, id_col: str = "row_id") -> DataFrame:
    """The rows ``training_table`` leaves out, with the reason and the null columns."""
    any_null = F.lit(False)
    for c in TRAINING_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in TRAINING_COLUMNS]), lambda x: x.isNotNull()
    )
    return rows.where(any_null).select(
        id_col,
        F.when(F.col("label").isNull(), F.lit("null_label")).otherwise(F.lit("null_feature")).alias("reason"),
        nulls.alias("null_columns"),
    )


def split_bucket(id_col: Column, seed: int = SEED) -> Column:
    """0..99 from the MD5 of '<seed>:<id>': first eight hex digits as an unsigned integer, mod 100.

    Depends only on the id, so copies share a bucket and the split ignores
    partitioning and row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def with_split(df: DataFrame, id_col: str = "row_id", seed: int = SEED, test_percent: int = 20) -> DataFrame:
    """Adds ``bucket`` and ``is_test`` (bucket below ``test_percent``)."""
    return df.withColumn("bucket", split_bucket(F.col(id_col), seed)).withColumn(
        "is_test", F.col("bucket") < test_percent
    )


def forest_pipeline(
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    feature_subset: str = FEATURE_SUBSET,
    max_bins: int = MAX_BINS,
) -> Pipeline:
    """Feature assembly (nulls kept as NaN, masked after scoring) and the forest."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy=feature_subset,
        maxBins=max_bins,
    )
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, id_col: str = "row_id", partitions: int | None = None, **settings) -> PipelineModel:
    """Fit the forest on ``train`` (features and ``label``).

    Bootstrap sampling and threshold binning depend on how rows sit in
    partitions, so rows are first laid out by a hash of the id and sorted
    within each partition: the same table then gives the same forest however
    it was read.
    """
    spark = train.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        train.select(id_col, *FEATURES, F.col("label").cast("double").alias("label"))
        .repartition(n, id_col)
        .sortWithinPartitions(id_col, *FEATURES, "label")
    )
    return forest_pipeline(**settings).fit(laid_out)


def class_one_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``_p1``: the forest's class-1 probability (NaN features still give a value)."""
    out = model.transform(df)
    return out.withColumn("_p1", vector_to_array(F.col("probability")).getItem(1)).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def score_events(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``ml_score`` (null when size or latency is null) and ``is_threat`` (score > 0.5)."""
    null_feature = F.col("response_size").isNull() | F.col("latency_ms").isNull()
    scored = class_one_probability(model, features)
    return (
        scored.withColumn("ml_score", F.when(~null_feature, F.col("_p1")))
        .drop("_p1")
        .withColumn("is_threat", threat_flag(F.col("ml_score")))
    )


def predict_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` (class 1) and ``prediction`` (1 when above 0.5)."""
    scored = class_one_probability(model, rows)
    return scored.withColumnRenamed("_p1", "probability").withColumn(
        "prediction", threat_flag(F.col("probability"))
    )


def accuracy_summary(predictions: DataFrame) -> DataFrame:
    """One row: test_rows, correct, accuracy and accuracy_text ('99.31%')."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)).cast("bigint").alias("correct"),
    )
    acc = F.try_divide(F.col("correct"), F.col("test_rows"))
    return agg.select(
        "test_rows",
        F.coalesce(F.col("correct"), F.lit(0).cast("bigint")).alias("correct"),
        acc.alias("accuracy"),
        percent(acc, 2).alias("accuracy_text"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Write the model to ``path``, replacing any model there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def forest_expression_sql(nodes: list[dict]) -> str:
    """The forest's class-1 probability as one SQL expression over the feature columns.

    ``nodes`` are the rows of the node table (tree_id, node_id, is_leaf,
    feature, threshold, left_child, right_child, prediction). Each tree is a
    nested CASE (``feature <= threshold`` goes left; null and NaN go right, as
    the forest sends them); the trees' leaf shares are averaged. The text is
    plain SQL, so other engines can score with the same forest.
    """
    trees: dict[int, dict[int, dict]] = {}
    for n in nodes:
        trees.setdefault(n["tree_id"], {})[n["node_id"]] = n

    def number(x: float) -> str:
        # Exponent notation reads as a double (not a decimal) in Spark SQL and elsewhere.
        return "%.17e" % float(x)

    def node_sql(tree: dict[int, dict], node_id: int) -> str:
        n = tree[node_id]
        if n["is_leaf"]:
            return number(n["prediction"])
        left = node_sql(tree, n["left_child"])
        right = node_sql(tree, n["right_child"])
        return f"CASE WHEN {n['feature']} <= {number(n['threshold'])} THEN {left} ELSE {right} END"

    parts = [node_sql(trees[t], 0) for t in sorted(trees)]
    return f"(({' + '.join(parts)}) / {number(len(parts))})"
