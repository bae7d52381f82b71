"""Keep expensive derived columns from being copied into predicates.

Catalyst pushes a filter below the projection that defines the columns it
tests by substituting their defining expressions. For cheap expressions that
is what you want; for a JSON parse or a scoring lambda it means the work runs
once in the filter and again in the projection. Producing the columns from
a one-row ``inline`` generator stops that: a predicate on generator output
cannot move below the generator, so it reads the computed value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fenced_columns(df: DataFrame, columns: Mapping[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its ``keep`` columns) plus ``columns``, computed behind a generator."""
    base = keep if keep is not None else [c for c in df.columns if c not in columns]
    derived = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*base, F.inline(F.array(derived)))
