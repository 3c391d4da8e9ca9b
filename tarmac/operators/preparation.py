"""The whole preparation of a raw extract, fitted once and reusable on new data.

Order of steps, which matters for the results:

1. keep rows whose raw ``Cancelled`` text is exactly ``0`` (before typing);
2. type the numeric columns by the lenient number rule;
3. index the four categories with vocabularies learned from the kept rows;
4. fill a null ``TailNum`` (after indexing, so the fill never adds a category),
   then a null label and ``CRSElapsedTime`` with 0;
5. one-hot encode the indexes (k slots for k known values; null or unseen gives
   an all-zero block);
6. drop the leaking, unused and raw category columns (a deny-list, so unknown
   columns pass through);
7. assemble the eleven numeric features and four blocks into ``features``.

The fitted state is a ``PipelineModel`` of persistable stages plus the
vocabulary table with its counts; both are saved side by side.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import encoding
from tarmac.operators.stages import DropColumns, FillNulls, FilterRows, LenientCast
from tarmac.spec import FLIGHTS, FeatureSpec


@dataclass
class PreparationModel:
    """A fitted preparation: the stage pipeline and the vocabularies behind it."""

    pipeline: PipelineModel
    labels: dict[str, list[str]]
    spec: FeatureSpec = FLIGHTS

    @property
    def block_sizes(self) -> dict[str, int]:
        return {c: len(self.labels[c]) for c in self.spec.categorical}

    @property
    def feature_width(self) -> int:
        return len(self.spec.numeric_features) + sum(self.block_sizes.values())

    def transform(self, raw: DataFrame) -> DataFrame:
        """Prepare raw extract rows; a null unfilled numeric feature fails the query."""
        return self.pipeline.transform(raw)

    def indexed(self, raw: DataFrame) -> DataFrame:
        """Kept, typed and indexed rows (the state before one-hot encoding)."""
        df = raw
        for stage in self.pipeline.stages:
            if isinstance(stage, OneHotEncoderModel):
                break
            df = stage.transform(df)
        return df

    def assemble(self, indexed: DataFrame) -> DataFrame:
        """The feature vectors of rows as :meth:`indexed` gives them."""
        steps = [isinstance(s, OneHotEncoderModel) for s in self.pipeline.stages]
        for stage in self.pipeline.stages[steps.index(True):]:
            indexed = stage.transform(indexed)
        return indexed

    def index_categories(self, df: DataFrame) -> DataFrame:
        """Add the four category index columns only (null and unseen values get k)."""
        for stage in self.pipeline.stages:
            if isinstance(stage, StringIndexerModel):
                df = stage.transform(df)
        return df

    def prepare_for_scoring(self, reports: DataFrame, keep_col: str | None = None) -> DataFrame:
        """Prepare rows to be scored: no row filter, and a null numeric feature
        yields a null ``features`` value instead of failing the query.

        With ``keep_col``, the vector with NaN in place of null numbers is kept
        under that name, so a model can score every row in one pass.
        """
        df = reports
        for stage in self.pipeline.stages:
            if isinstance(stage, FilterRows):
                continue
            if isinstance(stage, VectorAssembler):
                keep = stage.copy()
                keep.setHandleInvalid("keep")
                df = keep.transform(df)
                if keep_col:
                    df = df.withColumn(keep_col, F.col(self.spec.features_col))
                missing = F.lit(False)
                for c in self.spec.unfilled_numeric:
                    missing = missing | F.col(c).isNull()
                df = df.withColumn(self.spec.features_col,
                                   F.when(~missing, F.col(self.spec.features_col)))
                continue
            df = stage.transform(df)
        return df

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        """The vocabularies as ``column, value, idx`` rows."""
        rows = [(c, v, i) for c in self.spec.categorical for i, v in enumerate(self.labels[c])]
        return spark.createDataFrame(rows, "column string, value string, idx int")

    def save(self, path: str, vocab: DataFrame | None = None) -> None:
        """Save the pipeline and, beside it, the vocabulary table (with counts if given)."""
        self.pipeline.save(os.path.join(path, "pipeline"))
        table = vocab if vocab is not None else self.vocabulary_frame(SparkSession.getActiveSession())
        table.write.parquet(os.path.join(path, "vocabulary"))

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: FeatureSpec = FLIGHTS) -> PreparationModel:
        pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
        vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
        return cls(pipeline, encoding.collect_labels(vocab, spec.categorical), spec)


def fit_preparation(raw: DataFrame, spec: FeatureSpec = FLIGHTS,
                    vocab_rows: DataFrame | None = None) -> tuple[PreparationModel, DataFrame]:
    """Fit the preparation on ``raw``.

    ``vocab_rows`` optionally restricts the rows the vocabularies are learned from
    (for example the training split); they must already satisfy the row filter.
    Returns the model and the vocabulary table with its counts.
    """
    kept = vocab_rows if vocab_rows is not None else raw.where(F.expr(spec.keep_condition))
    # The vocabulary reaches the driver once (the fitted indexers hold it anyway);
    # the returned table is built from those rows, so it is never recomputed.
    rows = encoding.vocabulary(kept.select(*spec.categorical), spec.categorical).collect()
    labels = encoding.labels_from_rows(rows, spec.categorical)
    vocab = raw.sparkSession.createDataFrame(
        [tuple(r) for r in rows], "column string, value string, idx int, n_rows bigint")
    stages = [
        FilterRows(condition=spec.keep_condition),
        LenientCast(intColumns=list(spec.int_columns), floatColumns=list(spec.float_columns)),
        *encoding.indexer_models(labels, spec),
    ]
    stages += [FillNulls(columns=[c], value=v) for c, v in spec.string_fills.items()]
    stages.append(FillNulls(columns=list(spec.numeric_fills), value=0))
    indexed = raw
    for s in stages:
        indexed = s.transform(indexed)
    encoder = OneHotEncoder(inputCols=list(spec.index_columns),
                            outputCols=list(spec.vector_columns), dropLast=True).fit(indexed)
    stages += [
        encoder,
        DropColumns(columns=list(spec.drop_columns)),
        VectorAssembler(inputCols=list(spec.assembled_columns), outputCol=spec.features_col,
                        handleInvalid="error"),
        DropColumns(columns=list(spec.vector_columns)),
    ]
    return PreparationModel(PipelineModel(stages), labels, spec), vocab
