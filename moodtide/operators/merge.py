"""A kept table of hourly window counts, updated by merging landed increments.

Layout under the table folder:

* ``counts/v=N``   - the full counts table after N merges (Parquet);
* ``seen/inc=ID``  - ``seq``, time and label of the kept posts that increment ID contributed;
* ``_versions/N``  - commit marker naming every increment merged up to N.

A merge reads the newest committed version, drops posts whose ``seq`` an
earlier increment already counted (the anti-join reads only the seen files
of committed increments, filtered to the increment's ``seq`` range so
Parquet statistics prune the rest), adds the new posts' window counts with
one aggregation, writes version N+1 and commits it last. Merging an
increment that is already committed does nothing, and a merge that failed
before its marker leaves the previous version current.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators.counts import HOURLY, sliding_label_counts
from moodtide.plans.feed import labelled_posts
from moodtide.sinks.files import Files
from moodtide.sinks.tables import replace_table

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, sentiment string, count bigint"


class WindowCountsTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.files = Files(spark)

    def _latest(self) -> tuple[int, list[str]]:
        names = [n for n in self.files.list_names(posixpath.join(self.folder, "_versions")) if n.isdigit()]
        if not names:
            return 0, []
        version = max(int(n) for n in names)
        path = posixpath.join(self.folder, "_versions", f"{version:020d}")
        merged = json.loads(self.spark.read.text(path, wholetext=True).first()[0])["merged"]
        return version, merged

    def counts(self) -> DataFrame:
        version, _ = self._latest()
        if version == 0:
            return self.spark.createDataFrame([], COUNT_SCHEMA)
        return self.spark.read.parquet(posixpath.join(self.folder, "counts", f"v={version}"))

    def merged_increments(self) -> list[str]:
        return self._latest()[1]

    def merge(
        self, increment: DataFrame, increment_id: str, lexicon: Lexicon, keywords: Sequence[str] = DEFAULT_KEYWORDS
    ) -> bool:
        """Merge one increment of landed messages; False when it was merged before."""
        version, merged = self._latest()
        if increment_id in merged:
            return False
        posts = labelled_posts(increment, lexicon, keywords, columns=("seq", "arrival_ts", "sentiment"))
        if merged:
            lo, hi = increment.agg(F.min("seq"), F.max("seq")).first()
            seen = self.spark.read.parquet(*[posixpath.join(self.folder, "seen", f"inc={i}") for i in merged])
            seen = seen.select("seq").where((F.col("seq") >= F.lit(lo)) & (F.col("seq") <= F.lit(hi)))
            posts = posts.join(seen, "seq", "left_anti")
        seen_path = posixpath.join(self.folder, "seen", f"inc={increment_id}")
        # The windows are counted from what was stored, so messages are parsed and scored once.
        delta = sliding_label_counts(replace_table(posts, seen_path), *HOURLY).select("window_start", "window_end", "sentiment", "count")
        updated = (
            self.counts().unionByName(delta)
            .groupBy("window_start", "window_end", "sentiment")
            .agg(F.sum("count").cast("bigint").alias("count"))
        )
        updated.write.mode("overwrite").parquet(posixpath.join(self.folder, "counts", f"v={version + 1}"))
        self.files.write_text(
            posixpath.join(self.folder, "_versions", f"{version + 1:020d}"),
            json.dumps({"merged": [*merged, increment_id]}),
        )
        return True
