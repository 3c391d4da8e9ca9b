"""Linear, boosted-tree and factorization-machine regressors, and their parameters.

Fitting uses MLlib's estimators; every result is exposed as a DataFrame.  The
parameter tables are bounded by the feature width (or by the tree depth), the
size of a model that the driver holds anyway.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.regression import (
    FMRegressionModel,
    FMRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.spec import FLIGHTS

LABEL = FLIGHTS.label
FEATURES = FLIGHTS.features_col


def linear_regression(reg_param: float = 0.3, elastic_net: float = 0.8, max_iter: int = 10,
                      standardization: bool = True) -> LinearRegression:
    """Elastic-net least squares with intercept.

    With up to 4096 features MLlib solves it from one pass of sufficient
    statistics; wider vectors switch to the distributed quasi-Newton solver.
    """
    return LinearRegression(featuresCol=FEATURES, labelCol=LABEL, maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=elastic_net,
                            standardization=standardization, fitIntercept=True)


def gbt_regressor(seed: int = 42) -> GBTRegressor:
    """Five boosted trees of depth 5, 32 bins, learning rate 0.1, squared error."""
    return GBTRegressor(featuresCol=FEATURES, labelCol=LABEL, maxIter=5, maxDepth=5, maxBins=32,
                        stepSize=0.1, lossType="squared", subsamplingRate=1.0,
                        featureSubsetStrategy="all", seed=seed)


def fm_regressor(seed: int = 42) -> FMRegressor:
    """Second-order factorization machine: 8 factors, AdamW, step 0.001, full batches."""
    return FMRegressor(featuresCol=FEATURES, labelCol=LABEL, stepSize=0.001, factorSize=8,
                       maxIter=100, regParam=0.0, miniBatchFraction=1.0, initStd=0.01,
                       solver="adamW", fitIntercept=True, fitLinear=True, tol=1e-6, seed=seed)


def scaled_fm_regressor(width: int, seed: int = 42) -> Pipeline:
    """The factorization machine after standardizing the numeric slots.

    Clock times and flight numbers then weigh no more than the 0 and 1 of categories, and
    the step can be 0.5, with which 100 iterations get close to the optimum.
    """
    n = len(FLIGHTS.numeric_features)
    fm = fm_regressor(seed).setFeaturesCol("_scaled").setStepSize(0.5)
    return Pipeline(stages=[
        VectorSlicer(inputCol=FEATURES, outputCol="_numbers", indices=list(range(n))),
        VectorSlicer(inputCol=FEATURES, outputCol="_categories", indices=list(range(n, width))),
        StandardScaler(inputCol="_numbers", outputCol="_standard", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_standard", "_categories"], outputCol="_scaled"),
        fm,
    ])


def linear_coefficients(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """``slot, coefficient``: one row per slot and slot -1 for the intercept."""
    rows = [(-1, float(model.intercept))]
    rows += [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "slot int, coefficient double")


def objective_history(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """``iteration, objective`` from the starting point (0) to the returned solution."""
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, objective double")


# Stored layouts of MLlib vectors and matrices, read as plain structs.
_VECTOR = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
_MATRIX = ("struct<type:tinyint,numRows:int,numCols:int,colPtrs:array<int>,"
           "rowIndices:array<int>,values:array<double>,isTransposed:boolean>")


def _vector_slots(vec: str) -> F.Column:
    """``(slot, value)`` for every slot of a stored vector, zeros included."""
    v = F.col(vec)
    dense = F.transform(v["values"], lambda x, i: F.struct(i.alias("slot"), x.alias("value")))
    lookup = F.map_from_arrays(v["indices"], v["values"])
    sparse = F.transform(F.sequence(F.lit(0), v["size"] - 1), lambda i: F.struct(
        i.alias("slot"), F.coalesce(F.element_at(lookup, i), F.lit(0.0)).alias("value")))
    return F.when(v["type"] == 1, dense).otherwise(sparse)


def fm_parameters_from_saved(spark: SparkSession, saved_path: str) -> DataFrame:
    """``kind, slot, factor, value`` read from a saved factorization machine.

    The saved data is one row (intercept, linear vector, factor matrix); reading it
    with plain struct types lets Spark unpack the values into rows in the JVM,
    without passing width-sized arrays through Python.
    """
    schema = f"intercept double, linear {_VECTOR}, factors {_MATRIX}"
    data = spark.read.schema(schema).parquet(os.path.join(saved_path, "data"))
    intercept = data.select(F.lit("intercept").alias("kind"), F.lit(None).cast("int").alias("slot"),
                            F.lit(None).cast("int").alias("factor"), F.col("intercept").alias("value"))
    linear = data.select(F.inline(_vector_slots("linear"))).select(
        F.lit("linear").alias("kind"), "slot", F.lit(None).cast("int").alias("factor"), "value")
    m = F.col("factors")
    entries = data.select(m["numRows"].alias("rows"), m["numCols"].alias("cols"),
                          m["isTransposed"].alias("t"), m["type"].alias("type"),
                          F.posexplode(m["values"]).alias("pos", "value"))
    factor = entries.select(
        F.lit("factor").alias("kind"),
        F.when(F.col("t"), F.floor(F.col("pos") / F.col("cols"))).otherwise(
            F.col("pos") % F.col("rows")).cast("int").alias("slot"),
        F.when(F.col("t"), F.col("pos") % F.col("cols")).otherwise(
            F.floor(F.col("pos") / F.col("rows"))).cast("int").alias("factor"),
        F.when(F.col("type") == 1, F.col("value")).otherwise(
            F.raise_error(F.lit("sparse factor matrix")).cast("double")).alias("value"))
    return intercept.unionByName(linear).unionByName(factor)


def _as_threshold(categories: list[float], n_categories: int) -> tuple[float, bool]:
    """A categorical split as ``value <= threshold`` plus whether children swap.

    One-hot slots are binary categorical features, so the stored split lists the
    categories going left; a set that is a prefix of 0..k-1 is a threshold, and a
    set whose complement is a prefix is the same threshold with children swapped.
    """
    left = sorted(int(c) for c in categories)
    if left == list(range(len(left))):
        return float(len(left) - 1), False
    right = sorted(set(range(n_categories)) - set(left))
    if right == list(range(len(right))):
        return float(len(right) - 1), True
    raise ValueError(f"categorical split {left} of {n_categories} is not a threshold")


def gbt_nodes(spark: SparkSession, model: GBTRegressionModel, saved_path: str) -> DataFrame:
    """The trees of a saved boosted model as a node table.

    Columns ``tree, weight, node_id, depth, slot, threshold, left_child,
    right_child, prediction``; rows with ``slot`` value at most ``threshold`` go
    left.  Nodes are read from the saved model's data; the table is bounded by
    the number of trees times 2^(depth+1).
    """
    data = spark.read.parquet(os.path.join(saved_path, "data"))
    nodes = data.select(F.col("treeID").alias("tree"), "nodeData.id",
                        "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                        F.col("nodeData.split.featureIndex").alias("feature"),
                        F.col("nodeData.split.leftCategoriesOrThreshold").alias("split"),
                        F.col("nodeData.split.numCategories").alias("k"))
    rows = nodes.collect()
    children = {(r.tree, r.id): (r.leftChild, r.rightChild) for r in rows}
    depth: dict[tuple[int, int], int] = {}
    for tree in {r.tree for r in rows}:
        stack = [(0, 0)]
        while stack:
            node, d = stack.pop()
            depth[(tree, node)] = d
            left, right = children[(tree, node)]
            if left >= 0:
                stack += [(left, d + 1), (right, d + 1)]
    weights = list(model.treeWeights)
    out = []
    for r in rows:
        if r.leftChild < 0:
            split = (None, None, None, None)
        else:
            left, right = int(r.leftChild), int(r.rightChild)
            if r.k is None or r.k < 0:
                threshold = float(r.split[0])
            else:
                threshold, swap = _as_threshold(list(r.split), int(r.k))
                if swap:
                    left, right = right, left
            split = (int(r.feature), threshold, left, right)
        out.append((int(r.tree), float(weights[r.tree]), int(r.id), depth[(r.tree, r.id)],
                    *split, float(r.prediction)))
    return spark.createDataFrame(
        out, "tree int, weight double, node_id int, depth int, slot int, threshold double, "
             "left_child int, right_child int, prediction double")


SCORING_VECTOR = "_features_any"


def score_nullable(model, reports: DataFrame) -> DataFrame:
    """Apply a regression model; rows whose features are null get a null prediction.

    The model reads the always-set vector (unreadable numbers as NaN) and the
    prediction is nulled where ``features`` is null, so batch and streaming
    inputs are scored in one projection without splitting the rows.
    """
    scorer = model.copy()
    scorer.setFeaturesCol(SCORING_VECTOR)
    scored = scorer.transform(reports)
    return scored.withColumn("prediction", F.when(F.col(FEATURES).isNotNull(),
                                                  F.col("prediction"))).drop(SCORING_VECTOR)
