"""General relational steps that accept Columns or SQL expression strings.

Callers who build summaries from SQL fragments (a projection list, a filter,
grouping keys and aggregates, a join condition) can pass them as text; the
steps turn them into DataFrame operations, so Catalyst still sees one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _col(expr: ColumnLike) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def project(df: DataFrame, *exprs: ColumnLike) -> DataFrame:
    """Select expressions (``*``, derived columns, aliases, constants)."""
    return df.select(*[_col(e) for e in exprs])


def filter_rows(df: DataFrame, predicate: ColumnLike | None) -> DataFrame:
    """Keep rows matching ``predicate``; no predicate keeps all rows."""
    return df if predicate is None else df.where(_col(predicate))


def group_aggregate(df: DataFrame, keys: Sequence[ColumnLike], aggregates: Sequence[ColumnLike]) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` (partial aggregation before the shuffle)."""
    return df.groupBy(*[_col(k) for k in keys]).agg(*[_col(a) for a in aggregates])


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnLike | Sequence[str],
    select: Sequence[ColumnLike] | None = None,
    left_alias: str = "l",
    right_alias: str = "r",
) -> DataFrame:
    """Inner join of two aliased relations on key names or a condition, then project."""
    a, b = left.alias(left_alias), right.alias(right_alias)
    cond = list(on) if isinstance(on, (list, tuple)) else _col(on)
    joined = a.join(b, cond, "inner")
    return joined if select is None else joined.select(*[_col(e) for e in select])


def sort_rows(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Ascending global sort by ``keys`` (a range-partitioned sort, not a single task)."""
    return df.orderBy(*[_col(k) for k in keys])


def named_stage(df: DataFrame, name: str) -> DataFrame:
    """Name a result so later SQL can refer to it; returns the same DataFrame."""
    df.createOrReplaceTempView(name)
    return df


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Narrow columns to a target table's types, by name and in the table's order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
