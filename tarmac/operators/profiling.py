"""Profiles of raw and prepared tables, each computed in a single aggregation pass.

Every profile is one ``agg`` over the table (partial aggregates per task, one
small final merge), then unpivoted with ``stack`` into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.functions.numbers import is_missing_text


def _unpivot(wide: DataFrame, names: Sequence[str], fields: Sequence[str],
             keep: Sequence[str] = ()) -> DataFrame:
    """Turn ``<name>__<field>`` columns of a one-row frame into one row per name.

    Columns in ``keep`` are repeated on every output row.
    """
    parts = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{f}`" for f in fields) for n in names)
    return wide.selectExpr(f"stack({len(names)}, {parts}) AS (column, {', '.join(fields)})",
                           *keep)


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the number of nulls in every column, named like it."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: per column, nulls, empty text and not-a-number text (``NA`` is not missing)."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = is_missing_text(c) if isinstance(field.dataType, StringType) else c.isNull()
        aggs.append(F.count_if(missing).alias(field.name))
    return df.agg(*aggs)


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min_value"),
                 F.max(x).alias(f"{c}__max_value")]
    out = _unpivot(df.agg(*aggs), columns, ["n", "mean", "stddev", "min_value", "max_value"])
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))


def label_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Pearson correlation of each column with the label, over rows where both are set."""
    y = F.col(label).cast("double")
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [F.count(xs).alias(f"{c}__n"), F.corr(xs, ys).alias(f"{c}__r"),
                 F.var_pop(xs).alias(f"{c}__vx"), F.var_pop(ys).alias(f"{c}__vy")]
    out = _unpivot(df.agg(*aggs), columns, ["n", "r", "vx", "vy"])
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return out.select("column", "n", F.when(ok, F.col("r")).alias("correlation"))


def numeric_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float],
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (values present in the data) in one pass.

    ``accuracy`` bounds the rank error by n / accuracy, so 10000 keeps it ten
    times inside a 0.001·n tolerance.
    """
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    aggs = [F.percentile_approx(F.col(c).cast("double"), q_array, accuracy).alias(f"{c}__v")
            for c in columns]
    wide = _unpivot(df.agg(*aggs), columns, ["v"])
    pairs = F.transform(q_array, lambda q, i: F.struct(q.alias("q"),
                                                       F.col("v")[i].alias("value")))
    return wide.select("column", F.inline(pairs))


def category_cardinality(df: DataFrame, columns: Sequence[str], n_numeric: int,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, and the
    feature width they imply; one pass, constant memory per task."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"{c}__approx_distinct")
                    for c in columns])
    total = sum((F.col(f"{c}__approx_distinct") for c in columns), F.lit(n_numeric))
    wide = wide.withColumn("estimated_width", total.cast("bigint"))
    return _unpivot(wide, columns, ["approx_distinct"], keep=["estimated_width"])
