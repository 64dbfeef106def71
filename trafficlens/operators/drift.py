"""How far one set of feature rows has moved from another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.config import checkpoint_root

#: Distinct values are summed up in blocks of this width, so no task holds all of them.
BLOCK = 1 << 16


def feature_drift(training: DataFrame, events: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """One row per feature: counts and means of both sides, and the greatest distance of their distributions.

    distance is the largest difference, over all numbers x, between the shares of both sides' values at or below x.
    Every distinct value counts. outside_share is the share of event values outside of the training values' range.
    Features are whole numbers; rows that lack one are expected to be left out. What an empty side can't tell is null.
    """
    spark = training.sparkSession
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("value")) for f in features))).alias("p")
    side = lambda df, trained: df.select(pairs).groupBy("p.feature", "p.value").agg(F.count("*").alias("n")).withColumn("trained", F.lit(trained))
    of = lambda trained: F.coalesce(F.sum(F.when(F.col("trained") == trained, F.col("n"))), F.lit(0))
    values = side(training, True).unionByName(side(events, False)).groupBy("feature", "value").agg(of(True).alias("t"), of(False).alias("e"))
    checkpoint_root(spark)
    values = values.withColumn("block", F.floor(F.col("value") / BLOCK)).checkpoint()

    held = lambda n: F.when(F.col(n) > 0, F.col("value"))
    totals = values.groupBy("feature").agg(
        F.sum("t").alias("training_count"), F.sum("e").alias("event_count"),
        F.sum(F.col("value") * F.col("t")).alias("t_sum"), F.sum(F.col("value") * F.col("e")).alias("e_sum"),
        F.min(held("t")).alias("least"), F.max(held("t")).alias("most"),
    )
    blocks = values.groupBy("feature", "block").agg(F.sum("t").alias("block_t"), F.sum("e").alias("block_e"))
    earlier = Window.partitionBy("feature").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("feature", "block", *(F.coalesce(F.sum(f"block_{n}").over(earlier), F.lit(0)).alias(f"before_{n}") for n in "te"))
    inside = Window.partitionBy("feature", "block").orderBy("value")
    up_to = values.withColumns({f"upto_{n}": F.sum(n).over(inside) for n in "te"}).join(blocks, ["feature", "block"]).join(F.broadcast(totals), "feature")
    share = lambda n, count: F.try_divide(F.col(f"before_{n}") + F.col(f"upto_{n}"), F.col(count))
    outside = F.sum(F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("most")), F.col("e")).otherwise(0))
    distances = up_to.groupBy("feature").agg(
        F.max(F.abs(share("t", "training_count") - share("e", "event_count"))).alias("distance"),
        F.when(F.first("training_count") > 0, F.try_divide(outside, F.first("event_count"))).alias("outside_share"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    grid = spark.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return grid.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", count("training_count"), count("event_count"),
        F.try_divide("t_sum", "training_count").alias("training_mean"), F.try_divide("e_sum", "event_count").alias("event_mean"), "distance", "outside_share",
    )
