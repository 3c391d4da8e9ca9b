"""tarmac: tabular preparation and regression on Spark.

The flagship configuration predicts a flight's arrival delay from what is known
at take-off.  Operators take and return DataFrames; fitted state (vocabularies,
preparation pipelines, models) is stored as Spark ML artifacts and tables so a
later job can score new data without refitting.
"""

__version__ = "0.1.0"
