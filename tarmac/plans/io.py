"""Jobs over raw delimited extract lines: reading, header checks and quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import fingerprint, fresh_folder, job_folder, persisted
from tarmac.sources import delimited, loading
from tarmac.sources.tables import FLIGHT_CSV_LINES, flight_csv_lines, table_path
from tarmac.spec import EXTRACT_COLUMNS


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each file's lines as a text file, then read the folder as one source,
    binding fields by each file's header; every column is text."""
    folder = fresh_folder(spark, "landing", "extracts")
    delimited.stage_lines_as_files(flight_csv_lines(spark, data_dir), folder)
    return delimited.read_extract_files(spark, folder, line_end="\n")


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose field count differs from their file's header, written apart from
    the well-formed rows, which are bound and written to their own table."""
    lines = flight_csv_lines(spark, data_dir)
    run = fresh_folder(spark, "runs", "quarantine")
    fits = F.col("n_fields") == F.col("n_expected")
    with persisted(delimited.counted_lines(lines)) as counted:
        counted.where(~fits).select("file_name", "line_no", "n_fields", "n_expected").write.parquet(
            os.path.join(run, "quarantine"))
        head = delimited.headers(lines.where("line_no = 1"))
        delimited.bind_fields(counted.where(fits), head).write.parquet(os.path.join(run, "flights"))
    return spark.read.parquet(os.path.join(run, "quarantine"))


CSV_MALFORMED_LINES_SQL = r"""
WITH l AS (SELECT file_name, line_no, line,
                  length(regexp_replace(line, '"[^"]*"', '', 'g'))
                  - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS n
           FROM flight_csv_lines),
h AS (SELECT file_name, n AS n_expected FROM l WHERE line_no = 1)
SELECT l.file_name, l.line_no, CAST(l.n AS INTEGER) AS n_fields,
       CAST(h.n_expected AS INTEGER) AS n_expected
FROM l JOIN h USING (file_name)
WHERE l.line_no <> 1 AND l.line <> '' AND l.n <> h.n_expected"""


def raw_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.header_check(flight_csv_lines(spark, data_dir))


RAW_HEADER_CHECK_SQL = f"""
WITH h AS (SELECT file_name, string_split(line, ',') AS names FROM flight_csv_lines
           WHERE line_no = 1),
present AS (SELECT file_name, name AS "column", CAST(min(pos) AS INTEGER) AS position
            FROM (SELECT file_name, unnest(names) AS name,
                         generate_subscripts(names, 1) AS pos FROM h)
            GROUP BY 1, 2),
expected AS (SELECT file_name, unnest([{', '.join(f"'{c}'" for c in EXTRACT_COLUMNS)}]) AS "column"
             FROM h)
SELECT coalesce(e.file_name, p.file_name) AS file_name, coalesce(e."column", p."column") AS "column",
       p.position, e."column" IS NOT NULL OR p."column" IN ({', '.join(f"'{c}'" for c in EXTRACT_COLUMNS)})
         AS expected
FROM expected e FULL OUTER JOIN present p ON e.file_name = p.file_name AND e."column" = p."column\""""


def _scan_field_sql(c: str) -> str:
    f = f"(CASE WHEN coalesce(list_position(h.names, '{c}'), 0) > 0 THEN d.fields[list_position(h.names, '{c}')] END)"
    return (f"CASE WHEN {f} IS NULL OR {f} = '' THEN NULL "
            f"ELSE regexp_replace({f}, '^\"(.*)\"$', '\\1') END AS {c}")


# Fields bound by each file's header; no field holds a comma, so a plain split suffices.
CSV_SCAN_SQL = f"""
WITH h AS (SELECT file_name, string_split(line, ',') AS names FROM flight_csv_lines
           WHERE line_no = 1),
d AS (SELECT file_name, string_split(line, ',') AS fields FROM flight_csv_lines
      WHERE line_no <> 1 AND line <> '')
SELECT d.file_name, {', '.join(_scan_field_sql(c) for c in EXTRACT_COLUMNS)}
FROM d JOIN h USING (file_name)"""


def load_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract files that are new into the data folder's flight table, and give the
    ledger of all files loaded so far."""
    store = job_folder(spark, "extracts", fingerprint(table_path(data_dir.rstrip("/"), FLIGHT_CSV_LINES)))
    loading.load_new_files(flight_csv_lines(spark, data_dir), store)
    return loading.ledger(spark, store).drop("load")


LOAD_EXTRACTS_JOB_SQL = rf"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '"[^"]*"', '', 'g') AS bare FROM flight_csv_lines),
n AS (SELECT *, length(bare) - length(replace(bare, ',', '')) AS commas FROM l),
h AS (SELECT file_name, commas AS expected,
             list_sort(string_split(replace(line, '"', ''), ',')) = list_sort([{', '.join(f"'{c}'" for c in EXTRACT_COLUMNS)}]) AS ok
      FROM n WHERE line_no = 1)
SELECT file_name, coalesce(bool_or(ok), false) AS header_ok, count(*) FILTER (line_no <> 1) AS n_lines,
       count(*) FILTER (line_no <> 1 AND line = '') AS n_empty,
       count(*) FILTER (line_no <> 1 AND line <> '' AND commas IS DISTINCT FROM expected) AS n_quarantined,
       count(*) FILTER (line_no <> 1 AND line <> '' AND commas = expected) AS n_loaded
FROM n LEFT JOIN h USING (file_name) GROUP BY file_name"""
