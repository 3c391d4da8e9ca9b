"""Streaming versions of the cleaning, missing-value profile and scoring jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from tarmac.functions.dates import flight_date
from tarmac.functions.numbers import is_missing_text, lenient_int
from tarmac.operators import cleaning
from tarmac.operators.models import SCORING_VECTOR, score_nullable
from tarmac.operators.preparation import PreparationModel
from tarmac.session import VersionedTable, latest_version, read_latest

CLEAN_COLUMNS = ["flight_id", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
                 "CRSArrTime", "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance",
                 "TaxiOut", "Origin", "Dest", "UniqueCarrier", "TailNum", "source_file",
                 "loaded_at"]


def file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing at ``source`` (a folder or glob).

    A single file is watched through a one-file glob of its name, since the file
    source watches folders.
    """
    schema = spark.read.parquet(source).schema
    if source.endswith(".parquet"):
        source = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _trigger(writer, every: str | None):
    """Drain what is available and stop (``every`` None), or run continuously with a
    micro-batch every ``every`` (for example ``"1 minute"``)."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def clean_flights(records: DataFrame) -> DataFrame:
    """Stateless cleaning of raw records: keep flights not cancelled, type the
    numbers, fill the label and CRSElapsedTime, keep the raw categories (vocabularies
    need all data, so encoding is left to batch jobs).  Late and repeated records
    pass through unchanged."""
    kept = cleaning.filter_not_cancelled(records)
    typed = cleaning.fill_null_numeric(cleaning.cast_numeric(kept))
    return typed.select(*CLEAN_COLUMNS)


def start_clean_flights(records: DataFrame, sink: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Append cleaned rows to a Parquet table; the file sink's log makes the appends
    exactly-once across restarts."""
    writer = (clean_flights(records).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, every).start(sink)


def missing_totals(records: DataFrame) -> DataFrame:
    """Running totals per column as one state row: records seen and missing values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field in records.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = is_missing_text(c) if isinstance(field.dataType, StringType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"m__{field.name}"))
    return records.agg(*aggs)


def start_missing_counts(records: DataFrame, sink: str, checkpoint: str,
                         every: str | None = None) -> StreamingQuery:
    """Keep per-column missing counts up to date in a table, to be read with ``read_latest``.

    The totals live in the streaming state (one row), so a restart continues them
    from the checkpoint; each micro-batch writes a new version of the table with the
    new totals, which makes a replayed batch harmless.
    """
    names = [f.name for f in records.schema.fields]
    table = VersionedTable(records.sparkSession, sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        parts = ", ".join(f"'{n}', n_rows, `m__{n}`" for n in names)
        table.write(batch.selectExpr(f"stack({len(names)}, {parts}) AS (column, n_rows, n_missing)"), batch_id)

    writer = (missing_totals(records).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    return _trigger(writer, every).start()


def new_reports(reports: DataFrame) -> DataFrame:
    """``Origin``, ``flight_date`` and ``delay`` of each flight when it is first reported.

    A flight reported again is known by its text fields.  The state keeps 32 bytes for every
    flight, however old, since a report may be repeated at any time.
    """
    fields = [f.name for f in reports.schema.fields if isinstance(f.dataType, StringType)]
    text = F.to_json(F.struct(*fields))                  # leaves out nulls, but not empty text
    return (reports.withColumn("_report", F.unhex(F.sha2(text, 256))).dropDuplicates(["_report"])
            .select("Origin", flight_date().alias("flight_date"), lenient_int("DepDelay").alias("delay"))
            .where("flight_date is not null"))


def start_airport_delays(reports: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep each airport's flights and departure delays per day up to date in a table.

    Each micro-batch adds its new flights' sums to the version of the batch before it and
    writes the result as a version of its own.  A batch that is run again after a stop thus
    starts from the same figures.  Read the table with :func:`airport_delays`.
    """
    spark, table = reports.sparkSession, VersionedTable(reports.sparkSession, sink)
    keys, sums = ["Origin", "flight_date"], ["n_flights", "n_delays", "total_delay"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        figures = batch.select(*keys, F.lit(1).cast("long").alias("n_flights"), F.when(F.col("delay").isNotNull(), 1).otherwise(0).cast("long").alias("n_delays"),
                               F.coalesce("delay", F.lit(0)).cast("long").alias("total_delay"))
        before = latest_version(spark, sink, before=batch_id)
        if before is not None:
            figures = figures.unionByName(spark.read.parquet(before))
        table.write(figures.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]), batch_id)

    writer = new_reports(reports).writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def airport_delays(spark: SparkSession, sink: str) -> DataFrame:
    """The current figures: ``n_flights``, ``n_delays`` and ``mean_dep_delay`` per airport and day."""
    mean = F.when(F.col("n_delays") > 0, F.col("total_delay") / F.col("n_delays"))
    return read_latest(spark, sink).select("Origin", "flight_date", "n_flights", "n_delays", mean.alias("mean_dep_delay"))


def start_scoring(reports: DataFrame, preparation: PreparationModel, model, sink: str,
                  checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Score take-off reports as they arrive with a stored preparation and model,
    appending ``departure_id, reported_at, prediction`` rows to a table."""
    prepared = preparation.prepare_for_scoring(reports, keep_col=SCORING_VECTOR)
    scored = score_nullable(model, prepared).select("departure_id", "reported_at", "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, every).start(sink)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_folders(root: str) -> tuple[str, str]:
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")
