"""Evaluate an expensive expression once per row, even under later filters.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the filter condition.  For a cheap expression that is right;
for a JSON parse it means the parse runs once per reference in the filter and
again in the projection.  Values computed inside a one-row generator are
attributes the filter cannot be pushed past, so they are computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """``keep`` columns plus ``computed`` (aliased) columns, each evaluated once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))
