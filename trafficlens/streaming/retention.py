"""Keep the detection job's threat log small: drop expired threats and merge the many small batches.

The threats that stay are one current table, marked with the batches that went into it. The log is that table and all
later batches, so the detection job goes on writing as before, and a batch that it repeats after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.common import instant
from trafficlens.schemas import THREAT_LOG_SCHEMA
from trafficlens.sources.current import current_version, read_current, replace_current
from trafficlens.streaming.batches import drop_batches, read_batches
from trafficlens.streaming.detection import DetectionPaths


def finished_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many batches a query has finished, according to its checkpoint."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return max((int(name) + 1 for name in names if name.isdigit()), default=0)


def stored_threats(spark: SparkSession, paths: DetectionPaths) -> DataFrame:
    """The threat log as it stands: what was kept, and the batches since."""
    version = current_version(spark, paths.kept_threats)
    batches = read_batches(spark, paths.threat_log, THREAT_LOG_SCHEMA)
    return read_current(spark, paths.kept_threats, THREAT_LOG_SCHEMA).unionByName(batches.where(F.col("batch_id") >= (version[1] if version else 0)))


def keep_live_threats(spark: SparkSession, paths: DetectionPaths, as_of: str) -> DataFrame:
    """Drop the threats that have expired by ``as_of``, or never block, from the stored log, and merge the rest.

    Returns the log after that. If the job fails, the old log stays as it is. Merged batches that this process wrote
    are deleted, so the blocklist query must have read them; those of earlier processes are no longer read and
    can be deleted by hand. A batch still being written is left for the next time.
    """
    done = finished_batches(spark, paths.checkpoint("detection"))
    live = stored_threats(spark, paths).where((F.col("batch_id") < done) & (F.col("expires_at") > instant(as_of)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replace_current(live.coalesce(tasks), paths.kept_threats, mark=done)
    for folder in (paths.threat_log, paths.newest_threats):
        drop_batches(spark, folder, done - 1)
    return stored_threats(spark, paths)
