"""Publishing window counts: committed snapshots, requests to a receiver, pushes.

Snapshots: each micro-batch (or batch job) writes its windows' rows under
``batches/batch_id=N`` and then a commit marker for each day that its windows
end on. Readers only read batches that have a marker, so a window's rows become
visible together and a half-written batch is never seen. Windows that are
already committed are left out, whatever batch brings them again, and a batch
without new windows writes nothing. In append mode every (window, label) row of
a window is emitted in the same batch, so a batch boundary never splits a window.

Requests: each window becomes a begin, its rows and an end, numbered in time
order, in a stored log that a receiver replays.

Pushes: rows are sent from the executors through a caller-supplied
transport, tagged with the key ``(window_end, sentiment)`` so a receiver that
keeps one row per key is unaffected by repeated delivery.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.report import count_payload
from moodtide.functions.scoring import LABELS
from moodtide.operators.reports import snapshot_document_of
from moodtide.sinks.batches import BatchLog
from moodtide.sinks.files import Files

COUNT_COLUMNS = ("window_end", "sentiment", "count")
CHUNK_ROWS = 1_000

Sink = Callable[[DataFrame, int], None]


def in_turn(*sinks: Sink) -> Sink:
    """One ``foreachBatch`` function from several. Batches without rows reach none of them."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if not rows.isEmpty():
                for sink in sinks:
                    sink(rows, batch_id)
        finally:
            rows.unpersist()

    return publish


def print_counts(batch: DataFrame, batch_id: int) -> None:
    """Print the counts of the newest windows of a batch."""
    batch.orderBy(F.desc("window_end"), "sentiment").show(truncate=False)


class SnapshotPublisher:
    """``foreachBatch`` function that commits each batch of window counts as one unit."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, files = batch.sparkSession, Files(batch.sparkSession)
        columns = [c for c in ("window_start", *COUNT_COLUMNS) if c in batch.columns]
        rows = batch.select(*columns).persist()
        try:
            days = [str(r.day) for r in rows.select(F.to_date("window_end").alias("day")).distinct().collect()]
            committed = _read_batches(spark, self.folder, days)
            new = rows.join(committed.select("window_end").distinct(), "window_end", "left_anti").select(*columns) if committed else rows
            if not days or committed and new.isEmpty():
                return
            new.write.mode("overwrite").parquet(posixpath.join(self.folder, "batches", f"batch_id={batch_id}"))
            # The newest day comes last: only then is the batch complete for those who look for the newest window.
            for day in sorted(days):
                files.write_text(posixpath.join(self.folder, "_commits", day, f"{batch_id:020d}"), json.dumps({"batch_id": batch_id}))
        finally:
            rows.unpersist()


def _read_batches(spark: SparkSession, folder: str, days: Iterable[str]) -> DataFrame | None:
    """Rows of the batches that committed windows of these days."""
    files = Files(spark)
    ids = {int(n) for day in days for n in files.list_names(posixpath.join(folder, "_commits", day)) if n.isdigit()}
    paths = [posixpath.join(folder, "batches", f"batch_id={i}") for i in sorted(ids)]
    return spark.read.parquet(*paths) if paths else None


def committed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed window count: ``[window_start,] window_end, sentiment, count``.

    Fails when the data of a committed batch is missing.
    """
    committed = _read_batches(spark, folder, Files(spark).list_names(posixpath.join(folder, "_commits")))
    if committed is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, sentiment string, count bigint")
    return committed


REQUESTS = "receiver string, event_id bigint, received_at timestamp, path string, content_type string, body string"
STEPS = 8  # numbers kept free for the requests of one window end


class WindowRequests:
    """``foreachBatch`` function that stores each window as requests to a receiver, and the document readers load.

    A window's requests are a begin, one row per label and an end. Their
    ``event_id`` follows from the window's end, so windows are in time order and
    a request that is sent again has the number it had. The log remembers each
    batch, so a restart neither repeats nor loses one.
    """

    def __init__(self, spark: SparkSession, folder: str, receiver: str = "page"):
        self.log, self.receiver = BatchLog(spark, posixpath.join(folder, "requests"), REQUESTS), receiver
        self.documents, self.files = posixpath.join(folder, "documents"), Files(spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flag = lambda step, value: F.struct(F.lit(step).alias("step"), F.lit("/SetFlag").alias("path"), F.lit(json.dumps({"val": value})).alias("body"))
        flags = batch.select("window_end").distinct().select("window_end", F.inline(F.array(flag(0, True), flag(STEPS - 1, False))))
        place = F.array_position(F.array(*map(F.lit, LABELS)), F.col("sentiment")).cast("int")
        rows = batch.select("window_end", place.alias("step"), F.lit("/SendData").alias("path"), count_payload(F.col("sentiment"), F.col("count")).alias("body"))
        requests = flags.unionByName(rows).select(
            F.lit(self.receiver).alias("receiver"), (F.unix_seconds("window_end") * STEPS + F.col("step")).alias("event_id"),
            F.col("window_end").alias("received_at"), "path", F.lit("application/json").alias("content_type"), "body",
        )
        self.log.append(batch_id, requests.coalesce(1).sortWithinPartitions("event_id"), windows=flags.count() // 2)
        self._replace_document(batch)

    def _replace_document(self, batch: DataFrame) -> None:
        newest = batch.agg(F.max("window_end").alias("window_end"))
        found = snapshot_document_of(batch.join(newest, "window_end", "left_semi"), ["window_end"]).select(F.unix_seconds("window_end").alias("end"), "document").first()
        name = posixpath.join(self.documents, f"{found.end:020d}.js")
        if not self.files.exists(name):
            self.files.write_text(f"{name}.unfinished", found.document)
            self.files.rename(f"{name}.unfinished", name)

    def current_document(self) -> str | None:
        """The document of the newest window; older ones stay beside it."""
        names = [n for n in self.files.list_names(self.documents) if n.endswith(".js")]
        return self.files.read_text(posixpath.join(self.documents, names[-1])) if names else None


def requested_window_end(event_id: str) -> Column:
    """The window end that a request's number stands for."""
    return F.timestamp_seconds(F.floor(F.col(event_id) / STEPS))


class Transport:
    """Sends rows to a receiver. Each executor sends those of its own partitions, in chunks."""

    def send(self, rows: list[dict]) -> None:
        raise NotImplementedError

    def deliver(self, payloads: DataFrame) -> None:
        def send_partition(rows: Iterable) -> None:
            for chunk in batched(rows, CHUNK_ROWS):
                self.send([r.asDict() for r in chunk])

        payloads.foreachPartition(send_partition)


class FolderTransport(Transport):
    """A transport that appends each delivery to a folder as JSON lines, on any store that Spark can write."""

    def __init__(self, folder: str):
        self.folder = folder

    def deliver(self, payloads: DataFrame) -> None:
        payloads.write.mode("append").json(self.folder)


class HttpTransport(Transport):
    """A transport that POSTs each row as JSON to a receiver URL (no retries)."""

    def __init__(self, url: str, timeout_s: float = 10.0):
        self.url = url
        self.timeout_s = timeout_s

    def send(self, rows: list[dict]) -> None:
        import urllib.request

        for r in rows:
            req = urllib.request.Request(self.url, data=json.dumps(r).encode("utf-8"),
                                         headers={"content-type": "application/json"}, method="POST")
            urllib.request.urlopen(req, timeout=self.timeout_s).close()


def push_rows(counts: DataFrame, transport: Transport) -> None:
    """Send every count row from the executors, tagged with its key and payload."""
    payloads = counts.select(
        F.unix_micros("window_end").alias("window_end_us"),
        "sentiment",
        "count",
        count_payload(F.col("sentiment"), F.col("count")).alias("payload"),
    )

    transport.deliver(payloads)


def received_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What a receiver keeping one row per ``(window_end, sentiment)`` holds after deliveries."""
    got = spark.read.schema("window_end_us bigint, sentiment string, count bigint, payload string").json(folder)
    kept = got.groupBy("window_end_us", "sentiment").agg(F.max("count").alias("count"), F.max("payload").alias("payload"))
    return kept.select(F.timestamp_micros("window_end_us").alias("window_end"), "sentiment", "count", "payload")
