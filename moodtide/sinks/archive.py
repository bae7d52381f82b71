"""Appending messages to archive folders.

Two layouts: JSON lines (one ``{"seq":..,"raw":..}`` object per line, so any
raw text, newlines included, survives) and the capture layout of indented
JSON documents. Appends add new files and never rewrite earlier ones.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_json_lines(messages: DataFrame, folder: str) -> None:
    """Append ``seq, raw`` rows as JSON lines files."""
    messages.select("seq", "raw").write.mode("append").json(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("seq bigint, raw string").json(folder)


def append_indented(captured: DataFrame, folder: str) -> DataFrame:
    """Append each message as one indented document followed by a newline.

    Documents are ASCII. Messages that cannot be written (not valid JSON, or
    with a number beyond double precision's range) are skipped. Returns the
    written ``seq, doc`` rows. ``captured`` is a bounded capture (a first-N),
    so the Python rendering runs on few rows; the capture is deterministic,
    so the returned rows equal the ones written.
    """
    def indent_batch(raws: pd.Series) -> pd.Series:
        # each valid JSON text re-written indented by four spaces; NULL when it cannot be
        out = []
        for raw in raws:
            try:
                out.append(json.dumps(json.loads(raw), indent=4, allow_nan=False))
            except (TypeError, ValueError, RecursionError):
                out.append(None)
        return pd.Series(out, dtype="object")

    indented_json = F.pandas_udf(indent_batch, "string")
    docs = captured.select("seq", indented_json(F.col("raw")).alias("doc")).where(F.col("doc").isNotNull())
    docs.select("doc").write.mode("append").text(folder)
    return docs
