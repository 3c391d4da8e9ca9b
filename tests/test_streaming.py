"""Streaming jobs equal their batch results and resume without double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.operators import profiling
from tarmac.session import VersionedTable, latest_version, read_latest
from tarmac.streaming import jobs
from tests.flights import edge_rows


def _land(spark, folder, n):
    rows = edge_rows(spark)
    rows.withColumn("flight_id", F.col("flight_id") + 100 * n) \
        .write.parquet(os.path.join(folder, f"batch{n}"))


def test_clean_stream_resumes(spark, tmp_path):
    landing = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    _land(spark, landing, 1)
    records = jobs.file_stream(spark, landing + "/*")
    jobs.run_to_end(jobs.start_clean_flights(records, sink, ckpt))
    assert spark.read.parquet(sink).count() == 4
    _land(spark, landing, 2)
    records = jobs.file_stream(spark, landing + "/*")
    jobs.run_to_end(jobs.start_clean_flights(records, sink, ckpt))
    jobs.run_to_end(jobs.start_clean_flights(records, sink, ckpt))
    out = spark.read.parquet(sink)
    assert out.count() == 8 and out.select("flight_id").distinct().count() == 8


def test_missing_counts_stream_matches_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    _land(spark, landing, 1)
    jobs.run_to_end(jobs.start_missing_counts(jobs.file_stream(spark, landing + "/*"), sink, ckpt))
    _land(spark, landing, 2)
    jobs.run_to_end(jobs.start_missing_counts(jobs.file_stream(spark, landing + "/*"), sink, ckpt))
    got = {r.column: (r.n_rows, r.n_missing) for r in read_latest(spark, sink).collect()}
    batch = profiling.missing_counts(spark.read.parquet(landing + "/*")).first().asDict()
    assert got == {c: (12, v) for c, v in batch.items()}


def test_airport_delays_count_each_flight_once(spark, tmp_path):
    """Reports land in any order, are sent again, and the last batch is run again after a stop."""
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "delays", "ckpt"))
    rows = edge_rows(spark)
    fresh = rows.withColumn("DepDelay", F.when(F.col("flight_id") == 1, "NA").otherwise(F.col("DepDelay")))
    no_date = rows.limit(1).withColumn("DayofMonth", F.lit("31")).withColumn("Month", F.lit("2"))

    def land_and_run(reports, n):
        reports.write.parquet(os.path.join(landing, f"batch{n}"))
        jobs.run_to_end(jobs.start_airport_delays(jobs.file_stream(spark, landing + "/*").drop("source_file"), sink, ckpt))
        return {(r.Origin, r.flight_date.day): (r.n_flights, r.n_delays, r.mean_dep_delay) for r in jobs.airport_delays(spark, sink).collect()}

    first = land_and_run(rows.where("flight_id > 2"), 1)
    assert first["ORD", 10] == (1, 1, 40.0) and first["SEA", 9] == (1, 0, None)
    assert land_and_run(rows.where("flight_id > 2").withColumn("flight_id", F.lit(9)), 2) == first
    last = land_and_run(fresh.unionByName(rows).unionByName(no_date), 3)
    assert last == {**first, ("ORD", 7): (2, 1, 5.0), ("ATL", 8): (1, 1, 10.0)}
    os.remove(os.path.join(ckpt, "commits", "2"))        # as if stopped before the batch was marked as done
    os.remove(os.path.join(ckpt, "commits", ".2.crc"))
    assert land_and_run(rows.limit(0), 4) == last


def test_readers_find_a_whole_table(spark, tmp_path):
    table, folder = VersionedTable(spark, str(tmp_path)), str(tmp_path)
    for n in range(4):
        table.write(spark.range(n + 1), n)
        table.write(spark.range(99), n)                  # a batch that is run again
        (tmp_path / "staged-of-a-stopped-run").mkdir(exist_ok=True)
        assert read_latest(spark, folder).count() == n + 1
    assert latest_version(spark, folder, before=3).endswith("2") and latest_version(spark, folder, before=2) is None
