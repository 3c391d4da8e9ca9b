"""Small hand-written extract rows for edge tests (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.spec import EXTRACT_COLUMNS

# Made-up flights: a plain row, a leading-zero time and negative label, a cancelled
# row, a diverted row without a label, a row without TailNum and CRSElapsedTime,
# and a row whose Cancelled text is 0.00.
EDGE_CSV = """\
2008,1,7,1,905,900,1110,1100,AA,1,N1,125,120,105,10,5,ORD,ATL,606,5,15,0,,0,NA,NA,NA,NA,NA
2008,1,8,2,0005,2355,150,155,AA,2,N1,105,120,90,-5,10,ATL,ORD,606,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,9,3,NA,700,NA,900,ZZ,3,N9,NA,120,NA,NA,NA,SEA,SFO,679,NA,NA,1,B,0,NA,NA,NA,NA,NA
2008,1,10,4,1340,1300,NA,1530,UA,4,N2,NA,150,NA,NA,40,ORD,DEN,888,NA,20,0,,1,NA,NA,NA,NA,NA
2008,1,11,5,1800,1800,2002,2000,DL,5,,122,NA,105,2,0,ATL,ORD,606,5,12,0,,0,NA,NA,NA,NA,NA
2008,1,12,6,800,800,1000,1000,ZZ,6,N9,120,120,105,0,0,SEA,SFO,679,5,10,0.00,,0,NA,NA,NA,NA,NA"""


def edge_rows(spark: SparkSession, replace: dict | None = None) -> DataFrame:
    rows = []
    for i, line in enumerate(EDGE_CSV.splitlines(), start=1):
        fields = [f if f != "" else None for f in line.split(",")]
        rows.append((i, *fields))
    schema = "flight_id bigint, " + ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    df = df.withColumn("source_file", F.lit("ontime_2008_01.csv")).withColumn(
        "loaded_at", F.lit("2008-02-01 00:00:00").cast("timestamp"))
    for c, v in (replace or {}).items():
        df = df.withColumn(c, F.when(F.col("flight_id") == 1, F.lit(v)).otherwise(F.col(c)))
    return df
