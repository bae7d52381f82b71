"""A kept table of tracked posts that takes in new input and takes back deleted posts.

The folder holds two slots. A merge reads the committed slot, writes the other
one whole and commits it last, so readers never see half a merge, a failed one
changes nothing, and the text of a deleted post is gone from disk after the
next merge. Each slot has

* ``posts``    - one row per post, from its first mention;
* ``mentions`` - ``post_id, place`` of every message counted so far, so input that comes again counts once;
* ``deleted``  - ids of deleted posts, which stay out whatever comes later.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.sinks.files import Files

# Where a message was received. Places of different sources are ordered by ``source``.
PLACE = "struct<source: int, name: string, part: bigint, position: bigint>"
MENTIONS = f"post_id bigint, place {PLACE}, text string, sentiment string, posted_at timestamp"
TABLES = {
    "posts": f"{MENTIONS}, copies bigint",
    "mentions": f"post_id bigint, place {PLACE}",
    "deleted": "post_id bigint",
}


class PostStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.files = spark, folder, Files(spark)

    def _version(self) -> int:
        return max((int(n) for n in self.files.list_names(posixpath.join(self.folder, "_versions")) if n.isdigit()), default=0)

    def _path(self, version: int, table: str) -> str:
        return posixpath.join(self.folder, f"slot={version % 2}", table)

    def _read(self, table: str) -> DataFrame:
        version = self._version()
        if not version:
            return self.spark.createDataFrame([], TABLES[table])
        return self.spark.read.schema(TABLES[table]).parquet(self._path(version, table))

    def posts(self) -> DataFrame:
        """``post_id, text, sentiment, posted_at, copies`` of every post that wasn't deleted."""
        return self._read("posts").drop("place")

    def merge(self, mentions: DataFrame, deleted: DataFrame) -> None:
        """Take in ``mentions`` (columns of ``MENTIONS``) and take out the posts that ``deleted (post_id)`` names.

        A post's text, label and time come from its first mention by place,
        also when that one arrives last; ``copies`` counts its mentions. The
        same input again leaves the table as it is.
        """
        version = self._version() + 1
        write = lambda df, table: df.write.mode("overwrite").parquet(self._path(version, table))
        read = lambda table: self.spark.read.schema(TABLES[table]).parquet(self._path(version, table))

        write(self._read("deleted").unionByName(deleted.select("post_id").where("post_id IS NOT NULL")).distinct(), "deleted")
        gone = read("deleted")
        known = self._read("mentions")
        # One row per place, however often it was received.
        arrived = mentions.groupBy("post_id", "place").agg(*[F.min(c).alias(c) for c in ("text", "sentiment", "posted_at")])
        new = arrived.join(known, ["post_id", "place"], "left_anti").join(gone, "post_id", "left_anti")
        first = F.min(F.struct("place", "text", "sentiment", "posted_at")).alias("first")
        merged = (
            self._read("posts").join(gone, "post_id", "left_anti").unionByName(new.withColumn("copies", F.lit(1).cast("bigint")))
            .groupBy("post_id").agg(first, F.sum("copies").alias("copies"))
        )
        write(merged.select("post_id", "first.*", "copies"), "posts")
        write(known.unionByName(arrived.select("post_id", "place")).join(gone, "post_id", "left_anti").distinct(), "mentions")
        self.files.write_text(posixpath.join(self.folder, "_versions", f"{version:020d}"), json.dumps({"version": version}))
