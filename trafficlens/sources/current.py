"""Tables that jobs replace as a whole while others read them.

Such a table has two slots. A job writes the slot that isn't current and then adds a version file, which makes it
current in one step. A job that fails leaves the old state, and readers see the old state or the new one, never a mix.
Those that still read the old one can finish until the table is replaced once more. One job at a time replaces a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _versions(spark: SparkSession, root: str):
    """The file system and the folder of the version files, each named ``<number>-<mark>``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/versions")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, root: str) -> tuple[int, int] | None:
    """Number and mark of the table's current version, or None if it has never been written."""
    files, path = _versions(spark, root)
    if not files.exists(path):
        return None
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return max((tuple(map(int, name.split("-"))) for name in names if name[0].isdigit()), default=None)


def read_current(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The table's current version; an empty table if it has never been written."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/slot-{version[0] % 2}")


def replace_current(df: DataFrame, root: str, partition_by: list[str] | None = None, mark: int = 0) -> DataFrame:
    """Make ``df``, which may read the current version, the new version of the table and return it as written.

    ``mark`` is a number from 0 up that says what the version was made from.
    """
    spark = df.sparkSession
    version = current_version(spark, root)
    number = version[0] + 1 if version else 0
    df.write.mode("overwrite").parquet(f"{root}/slot-{number % 2}", partitionBy=partition_by)
    files, path = _versions(spark, root)
    files.mkdirs(path)
    files.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{number}-{mark}"))
    return read_current(spark, root, df.schema)
