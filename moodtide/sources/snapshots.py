"""Reading published snapshot documents (``var data = [...];``).

A document is readable when, after trimming, it is ``var data``, ``=``, a JSON
array and an optional ``;`` with optional white space between. Each array
element that is a JSON object is one entry; other elements give no entry but
keep their position. All of this is computed per document row with array
functions: no shuffle is needed to list entries or to total a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.messages import is_number, numbers_as_strings, parse_json_text
from moodtide.functions.report import parse_count

_DOC = r"(?s)^\s*var\s+data\s*=\s*(.*?)\s*;?\s*$"


def snapshot_array(document: Column) -> Column:
    """The document's array, each element as ``value`` and with its numbers as strings as ``written``; NULL when unreadable."""
    body = F.regexp_extract(document, _DOC, 1)
    v = parse_json_text(body)
    is_array = F.btrim(body, F.lit(" \t\n\r")).startswith("[")
    elements = lambda variant: F.try_variant_get(variant, "$", "array<variant>")
    both = F.arrays_zip(elements(v).alias("value"), elements(F.try_parse_json(numbers_as_strings(body))).alias("written"))
    return F.when(is_array & v.isNotNull(), both)


def _count_text(value: Column, written: Column) -> Column:
    member = F.variant_get(value, "$.count", "variant")
    textual = (F.schema_of_variant(member) == "STRING") | is_number(member)
    return F.when(textual, F.try_variant_get(written, "$.count", "string"))


def _entry(element: Column, i: Column) -> Column:
    e = element["value"]
    is_obj = F.schema_of_variant(e).startswith("OBJECT")
    label = F.when(F.schema_of_variant(F.variant_get(e, "$.sentiment", "variant")) == "STRING",
                   F.try_variant_get(e, "$.sentiment", "string"))
    return F.struct(
        i.alias("position"),
        is_obj.alias("is_entry"),
        label.alias("sentiment"),
        _count_text(e, element["written"]).alias("count_text"),
    )


def with_entries(docs: DataFrame, document_col: str = "document") -> DataFrame:
    """Add ``entries`` (array of entry structs), ``n_entries`` and ``total`` per document.

    ``total`` is the sum of the entries' readable counts, NULL when none is
    or the sum doesn't fit.
    """
    arr = snapshot_array(F.col(document_col))
    entries = F.filter(F.transform(arr, _entry), lambda x: x["is_entry"])
    with_counts = F.transform(
        entries,
        lambda x: F.struct(
            x["position"].alias("position"),
            x["sentiment"].alias("sentiment"),
            x["count_text"].alias("count_text"),
            parse_count(x["count_text"]).alias("count"),
        ),
    )
    out = docs.withColumn("entries", with_counts)
    total = F.aggregate(
        F.col("entries"),
        F.lit(None).cast("decimal(38,0)"),
        lambda acc, x: F.when(x["count"].isNull(), acc).otherwise((F.coalesce(acc, F.lit(0).cast("decimal(38,0)")) + x["count"]).cast("decimal(38,0)")),
        lambda acc: acc.try_cast("bigint"),
    )
    return out.withColumn("n_entries", F.coalesce(F.size("entries"), F.lit(0)).cast("bigint")).withColumn(
        "total", F.when(F.col("entries").isNotNull(), total)
    )


def snapshot_entries(docs: DataFrame, keys: list[str], document_col: str = "document") -> DataFrame:
    """One row per entry: ``keys..., position, sentiment, count_text, count, total``."""
    with_e = with_entries(docs, document_col)
    return with_e.select(*keys, "total", F.inline("entries")).select(
        *keys, "position", "sentiment", "count_text", "count", "total"
    )
