"""How much a model relies on each of its input variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.preparation import PreparationModel

#: Rows that exchange their values with each other, on average.
GROUP_ROWS = 100_000


def with_donor(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Add ``donor``, the ``columns`` of another row, so that every row gives them once.

    Rows are dealt into groups by a hash of their key, and in a group each takes the values
    of the next one by another hash.  This is a permutation of all rows that is the same in
    every run and depends on nothing but the keys.
    """
    groups = rows.count() // GROUP_ROWS + 1
    group = Window.partitionBy("_group").orderBy(F.xxhash64(F.lit("order"), key), key)
    given = F.struct(*columns)
    return (rows.withColumn("_group", F.pmod(F.xxhash64(F.lit("group"), key), F.lit(groups)))
            .withColumn("donor", F.coalesce(F.lead(given).over(group), F.first(given).over(group))).drop("_group"))


def permutation_importance(rows: DataFrame, preparation: PreparationModel, model, key: str = "flight_id") -> DataFrame:
    """``variable, rmse, shuffled_rmse, increase``: the error with true values, and with one variable's rearranged.

    ``rows`` are indexed but not yet encoded.  Each row is scored once as it is and once per
    variable with the value that another row gives; a category moves as one value.  The model
    is not fitted again.
    """
    spec = preparation.spec
    sources = dict(zip(spec.numeric_features + spec.categorical, spec.numeric_features + spec.index_columns))
    columns = list(sources.values())

    def version(variable: str | None):
        mine = [F.col(f"donor.{c}" if variable and sources[variable] == c else c).alias(c) for c in columns]
        return F.struct(F.lit(variable).cast("string").alias("variable"), *mine)

    needed = rows.select(key, spec.label, *columns)
    versions = with_donor(needed, columns, key).select(key, spec.label, F.inline(F.array(version(None), *map(version, sources))))
    scored = model.transform(preparation.assemble(versions))
    error = F.sqrt(F.avg((F.col(spec.label) - F.col("prediction")) ** 2))
    errors = scored.groupBy("variable").agg(error.alias("shuffled_rmse"))
    true = errors.where("variable is null").select(F.col("shuffled_rmse").alias("rmse"))
    return (errors.where("variable is not null").join(F.broadcast(true))
            .select("variable", "rmse", "shuffled_rmse", (F.col("shuffled_rmse") - F.col("rmse")).alias("increase")))
