"""Persistable pipeline stages for the table-level steps of the preparation.

Each stage holds only column names and SQL text as ML ``Params``, so a fitted
``PipelineModel`` containing them can be saved and loaded like any MLlib model.
All of them compile to plain projections and filters, which Catalyst collapses
into the surrounding scan.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import lenient_float, lenient_int


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    pass


class DropColumns(_Stage):
    """Remove named columns; names absent from the input are ignored."""

    columns = Param(Params._dummy(), "columns", "columns to remove",
                    typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, columns=None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.getOrDefault(self.columns))


class FilterRows(_Stage):
    """Keep rows where a SQL condition is true; false and null remove the row."""

    condition = Param(Params._dummy(), "condition", "SQL boolean expression",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, condition=None):
        super().__init__()
        self._setDefault(condition="true")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.where(F.expr(self.getOrDefault(self.condition)))


class LenientCast(_Stage):
    """Type raw text columns by the lenient number rule; absent columns are skipped."""

    intColumns = Param(Params._dummy(), "intColumns", "columns read as int",
                       typeConverter=TypeConverters.toListString)
    floatColumns = Param(Params._dummy(), "floatColumns", "columns read as float",
                         typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, intColumns=None, floatColumns=None):
        super().__init__()
        self._setDefault(intColumns=[], floatColumns=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        present = set(df.columns)
        typed = {c: lenient_int(c) for c in self.getOrDefault(self.intColumns) if c in present}
        typed.update({c: lenient_float(c) for c in self.getOrDefault(self.floatColumns)
                      if c in present})
        return df.withColumns(typed) if typed else df


class FillNulls(_Stage):
    """Replace nulls in the named columns by one constant; absent columns are skipped."""

    columns = Param(Params._dummy(), "columns", "columns to fill",
                    typeConverter=TypeConverters.toListString)
    value = Param(Params._dummy(), "value", "replacement value (text or number)")

    @keyword_only
    def __init__(self, *, columns=None, value=None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = [c for c in self.getOrDefault(self.columns) if c in df.columns]
        return df.fillna(self.getOrDefault(self.value), subset=cols) if cols else df
