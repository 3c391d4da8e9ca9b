"""Extract files are loaded once, with every line accounted for.  All lines are made up."""

from __future__ import annotations

import pytest

from tarmac.plans import io
from tarmac.sources import loading
from tarmac.spec import EXTRACT_COLUMNS
from tests.compare import assert_same_rows
from tests.test_delimited import ORDERED, REVERSED, ROW

GOOD = ",".join(ROW)
SCHEMA = "file_name string, line_no bigint, line string"
FILES = {
    "a.csv": [ORDERED, GOOD, GOOD, "", ORDERED, "1,2", " "],
    "b.csv": [REVERSED, ",".join(reversed(ROW))],
    "twice.csv": [ORDERED + ",Year", GOOD + ',"x,y"'],
    "case.csv": [ORDERED.replace("TailNum", "tailnum"), GOOD],
    "bare.csv": [None, GOOD, ""],
}


def lines(spark, *names):
    return spark.createDataFrame([(f, i, line) for f in names for i, line in enumerate(FILES[f], 1) if line is not None], SCHEMA)


def entries(spark, store):
    return {r.file_name: tuple(r)[1:6] for r in loading.ledger(spark, store).collect()}


def test_every_line_is_accounted_for(spark, tmp_path):
    store = str(tmp_path)
    assert loading.load_new_files(lines(spark, *FILES), store)
    assert entries(spark, store) == {"a.csv": (True, 6, 1, 2, 3), "b.csv": (True, 1, 0, 0, 1), "twice.csv": (False, 1, 0, 0, 1),
                                     "case.csv": (False, 1, 0, 0, 1), "bare.csv": (False, 2, 1, 1, 0)}
    rows = {(r.file_name, r.line_no): r for r in loading.flights(spark, store).collect()}
    want = {c: v or None for c, v in zip(EXTRACT_COLUMNS, ROW)}
    for key in (("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("twice.csv", 2)):
        assert {c: rows[key][c] for c in EXTRACT_COLUMNS} == want
    assert rows["a.csv", 5].Year == "Year" and rows["case.csv", 2].TailNum is None
    bad = {(r.file_name, r.line_no, r.line, r.n_fields, r.n_expected) for r in loading.quarantine(spark, store).collect()}
    assert bad == {("a.csv", 6, "1,2", 2, 29), ("a.csv", 7, " ", 1, 29), ("bare.csv", 2, GOOD, 29, None)}


def test_files_are_loaded_once(spark, tmp_path, monkeypatch):
    store = str(tmp_path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(loading, "publish", stop)              # stopped when all was written, but not in place
        loading.load_new_files(lines(spark, "a.csv"), store)
    assert entries(spark, store) == {} and loading.flights(spark, store).count() == 0
    assert loading.load_new_files(lines(spark, "a.csv"), store)
    assert not loading.load_new_files(lines(spark, "a.csv"), store)
    assert loading.load_new_files(lines(spark, "a.csv", "b.csv"), store)
    assert loading.flights(spark, store).groupBy("file_name").count().orderBy("file_name").collect() == [("a.csv", 3), ("b.csv", 1)]


def test_a_load_that_comes_second_starts_again(spark, tmp_path, monkeypatch):
    store, publish, rivals = str(tmp_path), loading.publish, ["a.csv"]

    def overtaken(spark_, staged, final):
        if rivals:
            loading.load_new_files(lines(spark, rivals.pop()), store)
        return publish(spark_, staged, final)

    monkeypatch.setattr(loading, "publish", overtaken)
    assert loading.load_new_files(lines(spark, "a.csv", "b.csv"), store)
    assert loading.flights(spark, store).count() == 4 and loading.ledger(spark, store).count() == 2


def test_job_equals_sql_and_reruns(spark, sf001):
    for _ in range(2):
        assert_same_rows(io.load_extracts_job(spark, sf001), sf001, io.LOAD_EXTRACTS_JOB_SQL)
