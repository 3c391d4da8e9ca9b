"""Generic column operators: drop, ordered assignment and row filtering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns, ignoring names that are absent."""
    return df.drop(*columns)


def assign_columns(df: DataFrame, assignments: Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Add or replace columns in the given order; each expression sees the earlier ones.

    Consecutive independent assignments could be folded into one ``withColumns``;
    dependent ones need their own projection, which Catalyst then collapses, so the
    physical plan is a single project either way.
    """
    for name, expr in assignments:
        df = df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)
    return df


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where the condition is true; false and null both remove the row."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)
