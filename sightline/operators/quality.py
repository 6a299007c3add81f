"""Declarative data checks.

A check suite is a list of ``Check`` values.  ``run_checks`` evaluates a suite
on one table and returns one row per check:
``(table_name, check_name, column_name, failures, observed, passed)``.

Row-level checks (not_null, accepted_range, not_null_proportion) are fused into
a single aggregate over one scan.  Each uniqueness or accepted-values check is a
``groupBy`` with map-side partial aggregation, so a hot value costs one row per
map task in the shuffle, never one task holding all of its rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "observed", "passed"]
RESULT_SCHEMA = (
    "table_name string, check_name string, column_name string, failures bigint, observed double, passed boolean"
)


@dataclass(frozen=True)
class Check:
    kind: str  # not_null | unique | unique_combination | accepted_values | accepted_range | not_null_proportion
    columns: tuple[str, ...]
    values: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    at_least: float | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def not_null(c: str) -> Check:
    return Check("not_null", (c,))


def unique(c: str) -> Check:
    return Check("unique", (c,))


def unique_combination(*cols: str) -> Check:
    return Check("unique_combination", tuple(cols))


def accepted_values(c: str, values: list[str]) -> Check:
    return Check("accepted_values", (c,), values=tuple(values))


def accepted_range(c: str, min_value: float | None = None, max_value: float | None = None) -> Check:
    return Check("accepted_range", (c,), min_value=min_value, max_value=max_value)


def not_null_proportion(c: str, at_least: float) -> Check:
    return Check("not_null_proportion", (c,), at_least=at_least)


def _outside_range(check: Check) -> Column:
    c = F.col(check.columns[0])
    cond = F.lit(False)
    if check.min_value is not None:
        cond = cond | (c < F.lit(check.min_value))
    if check.max_value is not None:
        cond = cond | (c > F.lit(check.max_value))
    return cond


def _row_check_aggregate(check: Check) -> Column:
    """The single aggregate a row-level check needs."""
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_range":
        return F.count_if(_outside_range(check))
    if check.kind == "not_null_proportion":
        return F.try_divide(F.count(c).cast("double"), F.count(F.lit(1)).cast("double"))
    raise ValueError(check.kind)


def _result(table_name: str, check: Check, failures: Column, observed: Column) -> Column:
    return F.struct(
        F.lit(table_name).alias("table_name"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column_name).alias("column_name"),
        failures.cast("long").alias("failures"),
        observed.cast("double").alias("observed"),
        (failures.cast("long") == 0).alias("passed"),
    )


def _row_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    aggs = [_row_check_aggregate(ch).alias(f"_a{i}") for i, ch in enumerate(checks)]
    fused = df.agg(*aggs)
    results = []
    for i, ch in enumerate(checks):
        a = F.col(f"_a{i}")
        if ch.kind == "not_null_proportion":
            failures = F.when(a < F.lit(ch.at_least), F.lit(1)).otherwise(F.lit(0))
            results.append(_result(table_name, ch, failures, a))
        else:
            results.append(_result(table_name, ch, a, F.lit(None)))
    return fused.select(F.inline(F.array(*results)))


def offending_groups(df: DataFrame, check: Check) -> DataFrame:
    """The values behind a failing grouped check: ``(columns..., row_count)``."""
    cols = [F.col(c) for c in check.columns]
    if check.kind == "unique":
        return (
            df.where(cols[0].isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .where("row_count > 1")
        )
    if check.kind == "unique_combination":
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    if check.kind == "accepted_values":
        c = cols[0]
        return (
            df.where(c.isNotNull() & ~c.isin(list(check.values)))
            .groupBy(c).agg(F.count(F.lit(1)).alias("row_count"))
        )
    raise ValueError(f"{check.kind} has no offending values")


def _group_check(df: DataFrame, table_name: str, check: Check) -> DataFrame:
    counted = offending_groups(df, check).agg(F.count(F.lit(1)).alias("_f"))
    return counted.select(F.inline(F.array(_result(table_name, check, F.col("_f"), F.lit(None)))))


GROUPED = ("unique", "unique_combination", "accepted_values")


def run_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate a suite on one table; one result row per check."""
    row_checks = [c for c in checks if c.kind not in GROUPED]
    parts = []
    if row_checks:
        parts.append(_row_checks(df, table_name, row_checks))
    parts += [_group_check(df, table_name, c) for c in checks if c.kind in GROUPED]
    return reduce(DataFrame.unionByName, parts).select(*RESULT_COLUMNS)


def run_suite(tables: dict[str, DataFrame], suite: dict[str, list[Check]]) -> DataFrame:
    """Run a suite over several named tables and return one result table."""
    parts = [run_checks(tables[name], name, checks) for name, checks in suite.items() if checks]
    return reduce(DataFrame.unionByName, parts)


def all_passed(results: DataFrame) -> bool:
    """True when every check passed (one small aggregate over the result rows)."""
    row = results.agg(F.count_if(~F.col("passed")).alias("failed")).first()
    return row["failed"] == 0


def failing_values(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Per failing check, the offending values rendered as text with their row counts.

    The value is NULL for not_null; for a combination the parts joined by '|',
    timestamps as ``yyyy-MM-dd HH:mm:ss``; numbers in plain decimal.
    """
    required = [c for c in checks if c.kind == "not_null"]
    parts = []
    if required:
        counts = _row_checks(df, table_name, required).where("failures > 0")
        parts.append(counts.select(
            "table_name", "check_name", "column_name", F.lit(None).cast("string").alias("value"),
            F.col("failures").alias("row_count")))
    for ch in checks:
        if ch.kind not in GROUPED:
            continue
        groups = offending_groups(df, ch)
        rendered = [_render(groups, c) for c in ch.columns]
        value = F.concat_ws("|", *rendered)
        if ch.kind == "unique_combination":
            value = F.concat_ws("|", *[F.coalesce(r, F.lit("")) for r in rendered])
        parts.append(
            groups.select(
                F.lit(table_name).alias("table_name"),
                F.lit(ch.kind).alias("check_name"),
                F.lit(ch.column_name).alias("column_name"),
                value.alias("value"),
                F.col("row_count").cast("long").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _render(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Plain decimal, no exponent and no trailing zeros: 46.5, not 4.65E1 or 46.5000.
        plain = c.cast("decimal(38,18)").cast("string")
        return F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return c.cast("string")
