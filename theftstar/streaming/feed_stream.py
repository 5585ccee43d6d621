"""Keeping the warehouse current from a stream of landed feed files.

The feed is read with Structured Streaming from a landing folder, files in
arrival order. Each micro-batch runs the same ingest and star load as the
batch jobs inside ``foreachBatch``: every write skips rows already stored,
so a batch replayed after a failure, or a restart from the checkpoint,
writes nothing twice. No event-time watermark is used: uniqueness never
expires and late reports are never dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftstar.functions.times import WINDOW_SECONDS, window_start
from theftstar.operators.analytics import sessions_by_gap
from theftstar.operators.validate import ROW_KEY
from theftstar.plans import jobs
from theftstar.schemas import INCIDENT_FEED
from theftstar.sources.feed import parse_incident_feed
from theftstar.sources.inputs import Inputs
from theftstar.sources.warehouse import Warehouse, path_missing


def read_landed_feed(spark: SparkSession, landing: str, files_per_batch: int = 64) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first."""
    return (spark.readStream.schema(INCIDENT_FEED)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def load_batch(spark: SparkSession, batch: DataFrame, static: Inputs, wh: Warehouse,
               time_added: dt.datetime | None = None) -> None:
    """Ingest one micro-batch of feed rows and publish its new reports.

    Duplicates are judged against every report stored before, so earlier
    batches count as earlier arrivals. New dimension members are claimed in
    arrival order. A batch that was stopped can run again: all its stored
    reports are offered to the star, which skips those published before.
    """
    jobs.publish_missing(spark, wh, jobs.ingest_batch(static, wh, batch, time_added))
    wh.release()


def stream_load(spark: SparkSession, static: Inputs, landing: str, wh: Warehouse,
                checkpoint: str, files_per_batch: int = 64,
                time_added: dt.datetime | None = None) -> DataFrame:
    """Process every landed file not yet seen; returns the published facts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, static, wh, time_added)

    _run(read_landed_feed(spark, landing, files_per_batch), handle, checkpoint)
    return jobs.current_facts(wh)


def stream_quarantine(spark: SparkSession, static: Inputs, landing: str, wh: Warehouse,
                      checkpoint: str, files_per_batch: int = 64,
                      time_added: dt.datetime | None = None) -> DataFrame:
    """Validate landed files as they arrive; returns the quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        jobs.ingest_batch(static, wh, batch, time_added)
        wh.release()

    _run(read_landed_feed(spark, landing, files_per_batch), handle, checkpoint)
    return wh.read("quarantine").select(*ROW_KEY, "id", "reason")


def stream_window_counts(spark: SparkSession, static: Inputs, landing: str, wh: Warehouse,
                         checkpoint: str, files_per_batch: int = 64) -> DataFrame:
    """Theft counts per scheduled five-day event window, kept current.

    Two streams: the first ingests landed files into the source layer; the
    second reads the source layer's new files and keeps a running count per
    event window in Spark's state store (complete output mode, no
    watermark, so a late report still updates its window). Each source row
    is a deduplicated report, so nothing counts twice.
    """
    stream_quarantine(spark, static, landing, wh, f"{checkpoint}/ingest", files_per_batch)
    source = (spark.readStream.schema(wh.schema("source_bikes"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(wh.path("source_bikes")))
    counts = source.groupBy(window_start(F.col("occurred_at")).alias("window_from")).agg(
        F.count(F.lit(1)).alias("thefts"))
    target = f"{wh.root}/reports/window_counts"

    def publish(frame: DataFrame, batch_id: int) -> None:
        frame.write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.schema("window_from long, thefts long").parquet(target).select(
        "window_from", (F.col("window_from") + WINDOW_SECONDS).alias("window_until"), "thefts")


def stream_dedupe_records(spark: SparkSession, landing: str, root: str, checkpoint: str,
                          files_per_batch: int = 64) -> DataFrame:
    """Each upstream id passed through once, its first arrival winning.

    The output table is the state: a batch emits, per id, its earliest row
    not already in the table. Batches arrive in file order, so the first
    batch holding an id holds its first arrival.
    """
    target = f"{root}/passed_ids"
    schema = "id long, landed_file string, position int"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_incident_feed(batch).where(F.col("id").isNotNull())
        first = parsed.groupBy("id").agg(F.min(F.struct(*ROW_KEY)).alias("w")).select(
            "id", "w.landed_file", "w.position")
        try:
            seen = spark.read.schema(schema).parquet(target).select("id")
            first = first.join(seen, "id", "left_anti")
        except AnalysisException as error:
            if not path_missing(error):
                raise
        work = Warehouse(spark, root)
        work.materialize(first, "passed").write.mode("append").parquet(target)
        work.release()

    _run(read_landed_feed(spark, landing, files_per_batch), handle, checkpoint)
    return spark.read.schema(schema).parquet(target)


def stream_postal_sessions(spark: SparkSession, static: Inputs, landing: str, wh: Warehouse,
                           checkpoint: str, files_per_batch: int = 64,
                           gap: int = 86_400) -> DataFrame:
    """Activity sessions of accepted reports per postal area, split by a day of quiet.

    Each batch appends the day pieces (first, last, count per postal area
    and day) of the reports it accepted, under its batch id, replacing that
    batch's pieces if it runs again. Sessions are built from the pieces, so
    a late report simply joins or merges the sessions around it.
    """
    pieces_path = f"{wh.root}/reports/postal_day_pieces"

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports = jobs.ingest_batch(static, wh, batch)
        pieces = reports.groupBy(F.col("address_postal").alias("postal"),
                               F.floor(F.col("occurred_at") / gap).alias("day")).agg(
            F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"),
            F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id))
        (pieces.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(pieces_path))
        wh.release()

    _run(read_landed_feed(spark, landing, files_per_batch), handle, checkpoint)
    pieces = spark.read.schema(
        "postal string, day long, first long, last long, n long, batch_id long").parquet(pieces_path)
    merged = pieces.groupBy("postal", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    w = Window.partitionBy("postal").orderBy("first")
    marked = merged.withColumn("_new", F.when(
        F.col("first") - F.lag("last").over(w) <= gap, 0).otherwise(1))
    marked = marked.withColumn("_run", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("postal", "_run").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").cast("long").alias("reports")).drop("_run")


def postal_sessions(accepted: DataFrame, gap: int = 86_400) -> DataFrame:
    """The same sessions computed in one batch job, for comparison."""
    runs = sessions_by_gap(accepted, "address_postal", "occurred_at", gap)
    return runs.select(F.col("address_postal").alias("postal"),
                       F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                       F.col("size").cast("long").alias("reports"))
