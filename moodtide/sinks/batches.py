"""A stored table that micro-batches append to, each of them once.

A batch is written to a folder of its own beside the table, with its counts,
and then renamed into the table. So readers, streams included, see all of a
batch or nothing; a retried batch finds its folder and changes nothing; and
counts add up exactly over any number of batches and restarts. The rename must
be atomic, as it is on HDFS.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from moodtide.sinks.files import Files

COUNTS = "_counts.json"  # Spark doesn't read files whose names begin like this


class BatchLog:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.schema, self.files = spark, schema, Files(spark)
        self.batches, self.unfinished = posixpath.join(folder, "batches"), posixpath.join(folder, "unfinished")
        self.files.make_folder(self.batches)

    def _path(self, batch_id: int) -> str:
        return posixpath.join(self.batches, f"{batch_id:020d}")

    def has(self, batch_id: int) -> bool:
        return self.files.exists(self._path(batch_id))

    def append(self, batch_id: int, rows: DataFrame, /, **counts: int) -> None:
        """Add ``rows`` (columns of the schema) as this batch, unless it is there."""
        if self.has(batch_id):
            return
        staged = posixpath.join(self.unfinished, uuid.uuid4().hex)
        rows.write.parquet(staged)
        self.files.write_text(posixpath.join(staged, COUNTS), json.dumps(counts))
        self.files.rename(staged, self._path(batch_id))

    def read(self, *batch_ids: int) -> DataFrame:
        """The rows of these batches, or of all."""
        paths = [self._path(i) for i in batch_ids] or [self.batches]
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The rows as a stream that goes on with batches to come."""
        reader: DataStreamReader = self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.batches)

    def batch_ids(self) -> list[int]:
        return [int(n) for n in self.files.list_names(self.batches)]

    def counts(self) -> dict[str, int]:
        """The counts of all batches, added up."""
        totals: dict[str, int] = {}
        for batch_id in self.batch_ids():
            for name, n in json.loads(self.files.read_text(posixpath.join(self._path(batch_id), COUNTS))).items():
                totals[name] = totals.get(name, 0) + n
        return totals
