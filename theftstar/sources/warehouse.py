"""The warehouse on storage: layers of Parquet tables under one root folder.

Tables are addressed by path, ``<root>/<layer>/<table>``, so no metastore is
needed. Large tables are partitioned by the month of the event, which lets an
incremental load read only the months it touches. Every read names its
schema, and a table that was never written reads as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar import schemas

# name -> (layer, folder, schema, partition column or None)
TABLES = {
    "parsed_feed": ("source", "parsed_feed", schemas.PARSED_FEED_TABLE, "event_month"),
    "feed_cursor": ("source", "feed_cursor", schemas.FEED_CURSOR, None),
    "landed_records": ("source", "landed_records", schemas.INCIDENT_FEED, None),
    "responses": ("source", "responses", schemas.RESPONSE_LOG, None),
    "source_bikes": ("source", "bikes", schemas.SOURCE_BIKES, "event_month"),
    "quarantine": ("source", "quarantine", schemas.QUARANTINE, "event_month"),
    "recovered": ("source", "recovered", schemas.RECOVERED, None),
    "skipped_runs": ("source", "skipped_runs", schemas.SKIPPED_RUNS, None),
    "replacements": ("source", "replacements", schemas.REPLACEMENTS, None),
    "transactions": ("source", "transactions", schemas.TRANSACTIONS, None),
    "dim_manufacturer": ("prod", "dim_manufacturer", schemas.DIM_MANUFACTURER, None),
    "dim_location": ("prod", "dim_location", schemas.DIM_LOCATION, None),
    "dim_date": ("prod", "dim_date", schemas.DIM_DATE, None),
    "staging_fact": ("staging", "fact_bike", schemas.FACT_BIKE, None),
    "fact_bike": ("prod", "fact_bike", schemas.FACT_BIKE, "event_month"),
    "sequences": ("prod", "sequences", schemas.SEQUENCES, None),
}


def path_missing(error: AnalysisException) -> bool:
    """True when a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


# Bytes of compressed rows that a task reads. Sorted for a join or an aggregate, they take some three times as much memory.
TASK_BYTES = "8m"
# Bytes of a file that a task reads; files are compressed better than shuffled rows.
SCAN_BYTES = "4m"
# Rows for which a write gets one more partition, up to Spark's default number: beyond it, shuffles sort the rows they write.
PARTITION_ROWS = 25_000
MOST_PARTITIONS = 200


def write_partitions(spark: SparkSession, rows: int) -> int:
    """How many partitions the joins and aggregates of a write are dealt out to: what the session says, or more for many rows."""
    return max(min(MOST_PARTITIONS, rows // PARTITION_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run writes in tasks that hold their rows in memory, so that nothing spills to disk however large the tables are.

    A task also writes up to 32 table partitions at once instead of sorting its rows by partition first.
    """
    wanted = {
        "spark.sql.shuffle.partitions": str(write_partitions(spark, rows)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
        "spark.sql.maxConcurrentOutputFileWriters": "32",
    }
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


class Warehouse:
    """The star schema and its source and staging layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._work: list[str] = []
        # The most rows that an input of this run has.
        self._rows = 0
        # Tables of another warehouse that are read in place, beside the rows written here.
        self._shared: dict[str, Warehouse] = {}

    def expect(self, rows: int) -> int:
        """Deal later writes out for an input of so many rows; returns the number of partitions."""
        self._rows = max(self._rows, rows)
        return write_partitions(self.spark, self._rows)

    def path(self, name: str) -> str:
        layer, folder, _, _ = TABLES[name]
        return f"{self.root}/{layer}/{folder}"

    def schema(self, name: str):
        return TABLES[name][2]

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema; empty if never written."""
        parts = [self._stored(name)]
        if name in self._shared:
            parts.append(self._shared[name].read(name))
        parts = [part for part in parts if part is not None]
        return reduce(DataFrame.unionByName, parts) if parts else self.empty(name)

    def _stored(self, name: str) -> DataFrame | None:
        """The rows written under this warehouse's own root; None if there never were any."""
        try:
            return self.spark.read.schema(self.schema(name)).parquet(self.path(name))
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return None

    def _write(self, name: str, frame: DataFrame, mode: str, path: str,
               complete: Callable[[DataFrame], DataFrame] | None = None, **options: str) -> None:
        partition = TABLES[name][3]
        if partition:
            # Few files a month, yet a large month is split: adaptive execution cuts by size.
            frame = frame.hint("rebalance", F.col(partition))
        if complete is not None:
            frame = complete(frame)
        frame = frame.select(*[F.col(f.name).cast(f.dataType) for f in self.schema(name).fields])
        writer = frame.write.mode(mode).options(**options)
        if partition:
            writer = writer.partitionBy(partition)
        with small_tasks(frame.sparkSession, self._rows):
            writer.parquet(path)

    def append(self, name: str, frame: DataFrame, complete: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Add rows to the table.

        ``complete`` adds columns from small lookup tables once the rows are dealt out by month, so
        that those columns are not moved with them.
        """
        self._write(name, frame, "append", self.path(name), complete)

    def overwrite(self, name: str, frame: DataFrame) -> None:
        """Replace the table's contents (used for staging only)."""
        self._write(name, frame, "overwrite", self.path(name))
        self._shared.pop(name, None)

    def replace_partitions(self, name: str, frame: DataFrame) -> None:
        """Replace the partitions that ``frame`` has rows in; all others stay.

        The rows are first written beside the table and noted. A replacement that was
        stopped half way is finished by ``finish_replacements``.
        """
        path = f"{self.root}/_replacements/{name}-{uuid.uuid4().hex[:12]}"
        self._write(name, frame, "error", path)
        if name in self._shared:
            self.append(name, self._shared.pop(name).read(name))
        self.append("replacements", self.spark.createDataFrame([(name, path, False)], schemas.REPLACEMENTS))
        self.finish_replacements()

    def finish_replacements(self) -> None:
        """Put noted rows in place, oldest first. Doing so twice does no harm."""
        open_ones = (self.read("replacements").groupBy("table_name", "path").agg(F.max("done").alias("done"))
                     .where(~F.col("done")).collect())
        for name, path, _ in open_ones:
            rows = self.spark.read.schema(self.schema(name)).parquet(path)
            self._write(name, rows, "overwrite", self.path(name), partitionOverwriteMode="dynamic")
            self.append("replacements", self.spark.createDataFrame([(name, path, True)], schemas.REPLACEMENTS))

    def start_from(self, other: "Warehouse") -> None:
        """Begin this new warehouse with every table of another one, which must stay and not change.

        Its rows are read where they are, through this object only; what is added is written here. A table is
        copied once some of its partitions are replaced.
        """
        self._shared = {name: other for name in TABLES if other.exists(name)}
        self._rows = other._rows

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    def ensure(self, *names: str) -> None:
        """Create the layers and tables that do not exist yet, empty."""
        for name in names:
            if not self.exists(name):
                self.append(name, self.empty(name))

    def exists(self, name: str) -> bool:
        return name in self._shared or self._stored(name) is not None

    def is_empty(self, name: str) -> bool:
        return self.read(name).isEmpty()

    # ---------------------------------------------------------- id ranges

    def next_id(self, table: str) -> int:
        """The first id not yet issued for ``table`` (1 for a new table)."""
        row = (self.read("sequences").where(F.col("table_name") == table)
               .agg(F.max("next_id").alias("n")).first())
        return int(row["n"] or 1)

    def reserve_ids(self, table: str, next_id: int) -> None:
        """Record that ids below ``next_id`` are issued; written before the rows."""
        frame = self.spark.createDataFrame([(table, int(next_id))], schemas.SEQUENCES)
        self.append("sequences", frame)

    # ------------------------------------------------------ work tables

    def materialize(self, frame: DataFrame, label: str) -> DataFrame:
        """Write ``frame`` to a new work table and read it back.

        This fixes the rows before the tables they were computed from change,
        and cuts the lineage, so a lost executor re-reads the written rows
        instead of recomputing the whole plan.
        """
        path = f"{self.root}/_work/{label}-{uuid.uuid4().hex[:12]}"
        with small_tasks(frame.sparkSession, self._rows):
            frame.write.mode("error").parquet(path)
        self._work.append(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def release(self) -> None:
        """Delete the work tables this handle wrote in this run.

        Call it once nothing still reads them: DataFrames returned by a job
        may be backed by its work tables, the warehouse tables never are.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._work:
            path = jvm.org.apache.hadoop.fs.Path(self._work.pop())
            path.getFileSystem(conf).delete(path, True)
