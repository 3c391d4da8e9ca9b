"""Delimited extract files: reading with per-file header binding, checking headers,
quarantining malformed lines, and writing headerless text.

Extract files do not all list their columns in the same order, so fields are
bound to columns by each file's own header, not by position.  Spark's CSV
reader takes one header for the whole source, so binding is done here with
column expressions: each data line is split, joined to its file's header (one
small row per file), and every expected column picks the field at the position
its name has in that header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType
from pyspark.ml.linalg import VectorUDT

from tarmac.session import fresh_folder, materialize
from tarmac.spec import EXTRACT_COLUMNS

# A comma followed by an even number of double quotes up to the end of the line,
# that is, a comma outside quoted text.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """The fields of a line, split at commas outside double quotes."""
    return F.split(line, FIELD_SEPARATOR, -1)


def field_count(line: Column) -> Column:
    """One plus the number of commas outside double quotes."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def unquoted_or_null(field: Column) -> Column:
    """A field without the double quotes around it; null if it is empty."""
    value = F.regexp_replace(field, r'^"(.*)"$', "$1")
    return F.when(field.isNull() | (field == ""), F.lit(None).cast("string")).otherwise(value)


def headers(lines: DataFrame) -> DataFrame:
    """``file_name, names``: each file's header line split into column names, one per file
    (a repeated copy of a header line is kept once)."""
    return (lines.select("file_name", F.split(F.col("line"), ",", -1).alias("names"))
            .dropDuplicates(["file_name"]))


def bound_fields(columns: Sequence[str]) -> list[Column]:
    """Each column's value from an array ``fields``, at the place of its name in ``names``."""
    out = []
    for c in columns:
        pos = F.array_position(F.col("names"), c)
        field = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        out.append(unquoted_or_null(field).alias(c))
    return out


def bind_fields(data: DataFrame, head: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Rows of ``file_name`` and ``columns`` (all text) from the data lines of files.

    ``data`` holds ``file_name, line`` without header lines, ``head`` what :func:`headers`
    gives.  Empty lines give no row.  A field is bound by the position of its column's name
    in its file's header, whatever else the header names; a column that the header lacks is
    null.  Double quotes around a field are removed, an empty field is null, and a short
    line leaves its missing trailing columns null.
    """
    fields = data.where(F.col("line") != "").select("file_name", split_fields(F.col("line")).alias("fields"))
    return fields.join(head, "file_name", "inner").select("file_name", *bound_fields(columns))


def bind_by_header(lines: DataFrame, is_header: Column,
                   columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """:func:`bind_fields` for lines among which ``is_header`` tells the headers."""
    return bind_fields(lines.where(~is_header), headers(lines.where(is_header)), columns)


def _file_name(df: DataFrame) -> DataFrame:
    """``file_name`` from the partition folder that holds a file's parts, else from the file."""
    if "file_name" in df.columns:
        return df
    return df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))


def read_extract_files(spark: SparkSession, path: str | Sequence[str],
                       columns: Sequence[str] = EXTRACT_COLUMNS, line_end: str | None = None) -> DataFrame:
    """Read a folder, glob or list of extract files as one source, every column text.

    Lines end with ``line_end``, or else with a line feed, a carriage return or both.

    The first line of every file is its header; all other lines are data, also if they
    repeat header text.  ``file_name`` is the name of the file (or of the partition folder
    that holds its parts, each with the header).

    The headers, one small row per file, are stored first.  Spark then knows their size
    and sends them to the data lines, which stay where they are.  Lines have no numbers, so
    a part's header is left out by its text, and as many copies as the data hold are added.
    """
    found = ["file_name string"] if "file_name" in spark.read.text(path).columns else []
    lines = (_file_name(spark.read.schema(", ".join(["value string", *found])).text(path, lineSep=line_end))
             .select("file_name", F.col("_metadata.file_path").alias("part"),
                     (F.col("_metadata.file_block_start") == 0).alias("begins"), F.col("value").alias("line")))
    first = materialize(lines.where("begins").withColumn("at", F.monotonically_increasing_id())
                        .groupBy("file_name", "part").agg(F.min_by("line", "at").alias("line")), fresh_folder(spark, "headers"))
    names = materialize(headers(first), fresh_folder(spark, "headers"))
    heads = first.select("part", F.col("line").alias("header"))
    is_header = F.col("begins") & (F.col("line") == F.col("header"))
    marked = lines.join(heads, "part")
    copies = materialize(marked.where(is_header).groupBy("file_name", "part", "line").agg((F.count("*") - 1).alias("n"))
                         .where("n > 0"), fresh_folder(spark, "headers"))
    data = (marked.where(~is_header).select("file_name", "line")
            .unionByName(copies.select("file_name", "line", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("col")))
    return bind_fields(data, names, columns)


def stage_lines_as_files(lines: DataFrame, folder: str, part_lines: int = 1_000_000) -> None:
    """Write ``file_name, line_no, line`` rows as text files, one folder per file name.

    A file of many lines becomes several parts of at most ``part_lines``, each starting with
    the header, so no task writes more than that.  Lines end with a line feed alone, as they
    may hold a carriage return.  Files without a line 1 have no header to be read by and are
    left out; loading quarantines their lines.
    """
    part = F.expr(f"(line_no - 2) div {part_lines}")
    last = lines.groupBy("file_name").agg(F.greatest(F.max(part), F.lit(0)).alias("_last"))
    head = (lines.where("line_no = 1").join(last, "file_name")
            .select("file_name", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last").cast("long"))).alias("_part"), "line_no", "line"))
    data = (lines.where("line_no > 1").join(lines.where("line_no = 1").select("file_name"), "file_name", "left_semi")
            .select("file_name", part.cast("long").alias("_part"), "line_no", "line"))
    rows = head.unionByName(data)
    (rows.repartition("file_name", "_part").sortWithinPartitions("file_name", "_part", "line_no")
     .select("file_name", "_part", "line").write.partitionBy("file_name", "_part").text(folder))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with ``n_fields`` and their header's count, ``n_expected``."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", field_count(F.col("line")).alias("n_expected"))
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    return data.withColumn("n_fields", field_count(F.col("line"))).join(head, "file_name")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, n_fields, n_expected`` for non-empty data lines whose
    field count differs from their file's header."""
    return (counted_lines(lines).where(F.col("n_fields") != F.col("n_expected"))
            .select("file_name", "line_no", "n_fields", "n_expected"))


def header_check(lines: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """``file_name, column, position, expected`` for every expected or present name.

    ``position`` is the 1-based place in the header (null when absent).
    """
    head = headers(lines.where("line_no = 1"))
    present = head.select("file_name", F.posexplode("names").alias("p", "column")).groupBy(
        "file_name", "column").agg((F.min("p") + 1).cast("int").alias("position"))
    expected = head.select("file_name", F.explode(F.array(*[F.lit(c) for c in columns]))
                           .alias("column"))
    names = F.array(*[F.lit(c) for c in columns])
    return (expected.join(present, ["file_name", "column"], "full_outer")
            .select("file_name", "column", "position",
                    F.array_contains(names, F.col("column")).alias("expected")))


def write_delimited(df: DataFrame, target: str) -> None:
    """Write a table as headerless comma-separated text into a new folder.

    Vectors are written as their JSON form, which decodes to the same vector;
    timestamps as ISO text with microseconds.  Fails if ``target`` exists.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, VectorUDT):
            c = F.to_json(F.struct(c.alias("v")))
        out.append(c.alias(field.name))
    (df.select(*out).write.mode("errorifexists")
     .option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(target))


def read_delimited_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_delimited`` back with the given schema."""
    text_schema = StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, VectorUDT) else f.dataType)
        for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", False)
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
           .option("mode", "FAILFAST").csv(target))
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, VectorUDT):
            wrapper = StructType([StructField("v", f.dataType)])
            c = F.from_json(c, wrapper)["v"]
        out.append(c.alias(f.name))
    return raw.select(*out)
