"""Capture archives: files of JSON documents, each indented and followed by a newline.

A file is split before every line whose first character is not white space,
``}`` or ``]``: nested lines of a document are indented and its closing brace
stands at the start of a line, so each piece is one document, while one-line
documents (``{}``, ``"keep-alive"``, malformed text) stand alone. Pieces lose
trailing white space; empty pieces are dropped. A file is one row and is
split with array functions inside its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.messages import is_json_text

_DOC_START = r"\n(?=[^\s}\]])"
_TRAILING_WS = r"[ \t\n\r\f\x0B]+$"


def archive_documents(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """One row per document: ``file_name, doc_index, doc, valid``."""
    pieces = F.transform(F.split(F.col(content_col), _DOC_START), lambda p: F.regexp_replace(p, _TRAILING_WS, ""))
    docs = F.filter(pieces, lambda p: p != "")
    out = files.select(F.col(name_col).alias("file_name"), F.posexplode(docs).alias("doc_index", "doc"))
    return out.select("file_name", F.col("doc_index").cast("int"), "doc",
                      is_json_text(F.col("doc")).alias("valid"))


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files of an archive folder as ``file_name, content`` (each file is one row)."""
    files = spark.read.text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
