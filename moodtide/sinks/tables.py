"""Where jobs write, and how they replace or append tables.

Jobs write below the shared folder the cluster names in ``spark.checkpoint.dir``
(never a machine-local temporary folder), under ``moodtide/<kind>/<name>``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    d = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach before running jobs that write"
        )
    return d


def work_path(spark: SparkSession, kind: str, name: str) -> str:
    """A stable path for a named output (re-runs replace it)."""
    return posixpath.join(shared_dir(spark), "moodtide", kind, name)


def fresh_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unique path for one run of a job (streams, checkpoints)."""
    return posixpath.join(shared_dir(spark), "moodtide", kind, f"{name}-{uuid.uuid4().hex[:12]}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run; read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def printed(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new table, print its first rows, and read it back."""
    table = replace_table(df, fresh_path(df.sparkSession, "tables", name))
    table.show(truncate=False)
    return table


class Scratch:
    """A new folder in the shared one for the steps of one run.

    A step written here isn't computed again when executors are lost. Use it as
    a context to remove the folder at the end; results must then have been
    written elsewhere.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.steps = spark, fresh_path(spark, "scratch", name), 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self.steps += 1
        path = posixpath.join(self.folder, f"{self.steps:04d}-{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure: object) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
