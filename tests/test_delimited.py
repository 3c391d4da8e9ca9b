"""Delimited extracts: header binding, quarantine, header check, headerless output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.sources import delimited
from tarmac.spec import EXTRACT_COLUMNS

# Made-up extract lines: one file in the documented column order, one with its
# header reversed, quoted text fields, an empty line and a short line.
ORDERED = ",".join(EXTRACT_COLUMNS)
REVERSED = ",".join(reversed(EXTRACT_COLUMNS))
ROW = ["2008", "1", "7", "1", "905", "900", "1110", "1100", "AA", "1", "N1", "125", "120", "105",
       "10", "5", "ORD", "ATL", "606", "5", "15", "0", "", "0", "NA", "NA", "NA", "NA", "NA"]


def _lines(spark):
    quoted = [f'"{v}"' if c in ("UniqueCarrier", "TailNum", "Origin", "Dest") else v
              for c, v in zip(EXTRACT_COLUMNS, ROW)]
    rows = [
        ("a.csv", 1, ORDERED), ("a.csv", 2, ",".join(ROW)), ("a.csv", 3, ""),
        ("a.csv", 4, ",".join(ROW[:-3])),
        ("b.csv", 1, REVERSED), ("b.csv", 2, ",".join(reversed(quoted))),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_bind_by_header(spark):
    out = delimited.bind_by_header(_lines(spark), F.col("line_no") == 1).collect()
    assert len(out) == 3
    want = {c: (v if v != "" else None) for c, v in zip(EXTRACT_COLUMNS, ROW)}
    full = [r for r in out if r.LateAircraftDelay is not None]
    assert len(full) == 2
    for r in full:
        assert {c: r[c] for c in EXTRACT_COLUMNS} == want
    short = [r for r in out if r.LateAircraftDelay is None][0]
    assert short.WeatherDelay == "NA" and short.NASDelay is None and short.SecurityDelay is None


def test_read_files_as_one_source(spark, tmp_path):
    folder = str(tmp_path / "landing")
    delimited.stage_lines_as_files(_lines(spark), folder)
    files = delimited.read_extract_files(spark, folder)
    direct = delimited.bind_by_header(_lines(spark), F.col("line_no") == 1)
    assert files.exceptAll(direct).count() == 0 and direct.exceptAll(files).count() == 0
    assert dict(files.dtypes)["Year"] == "string"


def test_carriage_returns_and_files_without_header(spark, tmp_path):
    odd = [f"{v}\r" if c == "TailNum" else v for c, v in zip(EXTRACT_COLUMNS, ROW)]
    rows = [("a.csv", 1, ORDERED), ("a.csv", 2, ",".join(odd)), ("a.csv", 3, ",".join(ROW) + "\r"), ("none.csv", 2, ",".join(ROW))]
    delimited.stage_lines_as_files(spark.createDataFrame(rows, _lines(spark).schema), str(tmp_path / "in"))
    got = delimited.read_extract_files(spark, str(tmp_path / "in"), line_end="\n").collect()
    assert sorted((r.file_name, r.TailNum, r.LateAircraftDelay) for r in got) == [("a.csv", "N1", "NA\r"), ("a.csv", "N1\r", "NA")]


def test_malformed_and_header_check(spark):
    bad = delimited.malformed_lines(_lines(spark)).collect()
    assert [(r.file_name, r.line_no, r.n_fields, r.n_expected) for r in bad] == [("a.csv", 4, 26, 29)]
    check = delimited.header_check(_lines(spark)).collect()
    assert len(check) == 58 and all(r.expected and r.position for r in check)
    pos = {(r.file_name, r.column): r.position for r in check}
    assert pos[("b.csv", "Year")] == 29 and pos[("a.csv", "Year")] == 1


def test_header_check_flags_unknown_and_missing(spark):
    header = ",".join(["Gate"] + list(EXTRACT_COLUMNS[1:]))
    lines = spark.createDataFrame([("c.csv", 1, header)], "file_name string, line_no bigint, line string")
    rows = {r.column: r for r in delimited.header_check(lines).collect()}
    assert rows["Gate"].expected is False and rows["Gate"].position == 1
    assert rows["Year"].expected is True and rows["Year"].position is None


def test_headerless_round_trip_and_refusal(spark, tmp_path):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

    schema = StructType([StructField("id", LongType()), StructField("x", FloatType()),
                         StructField("ts", StringType()), StructField("v", VectorUDT())])
    df = spark.createDataFrame(
        [(1, 2.5, "2008-01-01 10:00:00.123456", Vectors.sparse(5, [1, 3], [1.0, -2.5])),
         (2, None, "2008-01-02 00:00:00", Vectors.dense([0.1, 0.0, 3.0]))],
        schema).withColumn("ts", F.col("ts").cast("timestamp"))
    target = str(tmp_path / "out")
    delimited.write_delimited(df, target)
    back = delimited.read_delimited_table(spark, target, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert not any(open(os.path.join(target, f)).read().startswith("id")
                   for f in os.listdir(target) if f.startswith("part-"))
    with pytest.raises(Exception):
        delimited.write_delimited(df, target)


def test_first_line_is_the_header_whatever_it_says(spark, tmp_path):
    # Made-up files: one with an extra column name, one that repeats its header as data.
    extra = tmp_path / "in" / "extra.csv"
    extra.parent.mkdir()
    extra.write_text("Gate,Year,Origin,Nonsense\nB1,2008,  ORD ,x\nB2,2007,\"ATL\",y\n")
    (tmp_path / "in" / "repeated.csv").write_text("Year,Month\nYear,Month\n2008,3\n\n")
    out = delimited.read_extract_files(spark, str(tmp_path / "in"))
    rows = sorted((r.file_name, r.Year, r.Month, r.Origin) for r in out.collect() if r.file_name == "extra.csv")
    assert rows == [("extra.csv", "2007", None, "ATL"), ("extra.csv", "2008", None, "  ORD ")]
    rows = sorted((r.Year, r.Month) for r in out.collect() if r.file_name == "repeated.csv")
    assert rows == [("2008", "3"), ("Year", "Month")]


def test_lines_of_white_space_are_rows(spark, tmp_path):
    # A made-up file with blank lines, an empty one and two copies of its header.
    (tmp_path / "a.csv").write_text("Year,Month\n \n\n \t\nYear,Month\n2008,3\nYear,Month\n")
    out = delimited.read_extract_files(spark, str(tmp_path / "a.csv"))
    assert sorted((r.Year, r.Month or "") for r in out.collect()) == [
        (" ", ""), (" \t", ""), ("2008", "3"), ("Year", "Month"), ("Year", "Month")]


def test_numeric_file_names_stay_text_and_long_files_are_parted(spark, tmp_path):
    rows = [("2007", 1, "Year,Month")] + [("2007", i, f"2007,{i}") for i in range(2, 24)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    folder = str(tmp_path / "landing")
    delimited.stage_lines_as_files(lines, folder, part_lines=5)
    out = delimited.read_extract_files(spark, folder)
    assert dict(out.dtypes)["file_name"] == "string"
    assert sorted(int(r.Month) for r in out.collect()) == list(range(2, 24))
    assert {r.file_name for r in out.collect()} == {"2007"}


def test_data_lines_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Year,Month\n2008,3\n")
    out = delimited.read_extract_files(spark, str(tmp_path / "a.csv"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan


def test_padded_text_survives_writing(spark, tmp_path):
    df = spark.createDataFrame([(" a ", 1)], "s string, n int")
    delimited.write_delimited(df, str(tmp_path / "out"))
    assert delimited.read_delimited_table(spark, str(tmp_path / "out"), df.schema).first().s == " a "
