"""Stored state is published once and never half-written."""

from __future__ import annotations


def test_stored_once_publishes_first_copy_only(spark, tmp_path):
    import os

    from tarmac.session import stored_once

    final = str(tmp_path / "state")
    calls = []

    def write(path):
        calls.append(path)
        spark.range(3).write.parquet(path)

    stored_once(spark, final, write)
    stored_once(spark, final, write)
    assert len(calls) == 1 and spark.read.parquet(final).count() == 3
    assert sorted(os.listdir(tmp_path)) == ["state"]
