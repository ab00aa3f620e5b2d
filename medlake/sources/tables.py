"""Input tables and layer storage.

``read_input`` loads a named Parquet table from a folder of ``<name>.parquet`` files. ``Lakehouse`` stores the
layers under one root: bronze is partitioned by ``ingestion_date`` and rewritten with dynamic partition overwrite; logs are
appended to.

A table that changes as a whole, such as a history, is written to a new folder before its name points there. A failed write
leaves the old table as it was, and readers that have begun keep what they read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed or stored table kept as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Parquet files at ``location``, which is made an empty table if nothing has been written there yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(location)
    return spark.read.schema(schema).parquet(location)


def new_run_id(now: dt.datetime | None = None) -> str:
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Lakehouse:
    """Layer tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        """The path of a table's files, without scheme or host, which the catalog may leave out."""
        facts = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return urlsplit(facts.where("col_name = 'Location'").first().data_type).path

    def point(self, name: str, location: str, schema: T.StructType) -> None:
        """Register ``name`` at ``location``, or repoint it there if it already exists."""
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({_ddl(schema)}) USING parquet LOCATION '{location}'")

    def replace(self, name: str, rows: DataFrame, schema: T.StructType) -> str:
        """Write ``rows``, which may come from the table itself, as the table's new content; returns their folder."""
        location = self.path("tables", name, new_run_id())
        rows.select(*schema.fieldNames()).write.parquet(location)
        self.point(name, location, schema)
        return location

    def create_if_missing(self, name: str, schema: T.StructType, location: str | None = None) -> bool:
        """Create an empty table (or register existing files) unless ``name`` exists; True when created."""
        if self.exists(name):
            return False
        loc = location or self.path("tables", name, "v0")
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(loc)
        self.point(name, loc, schema)
        return True

    def create_partitioned(self, name: str, schema: T.StructType, partition: str = "ingestion_date") -> None:
        """Name the layer that ``overwrite_partitions`` writes, with what it holds so far."""
        location = self.path("tables", name, "data")
        self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(schema)}) USING parquet "
            f"PARTITIONED BY ({partition}) LOCATION '{location}'"
        )
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def overwrite_partitions(self, name: str, rows: DataFrame, schema: T.StructType, days: list[str] | None = None) -> int:
        """Replace the ``ingestion_date`` partitions that ``rows`` has; returns the rows written, observed meanwhile.

        Partitions of ``days`` without any rows are emptied. Without ``days``, an empty batch replaces none.
        """
        location = self.path("tables", name, "data")
        written = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        first = min(days) if days else "1970-01-01"
        place = F.pmod(F.datediff(F.to_date("ingestion_date"), F.lit(first).cast("date")), F.lit(32768)).cast("long")
        (
            rows.select(*schema.fieldNames())
            .observe(written, F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg(place).alias("days"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingestion_date")
            .parquet(location)
        )
        metrics = written.get  # empty if Spark could tell that there were no rows
        found = metrics.get("days") or bytes(4096)
        distance = {day: (dt.date.fromisoformat(day) - dt.date.fromisoformat(first)).days for day in days or []}
        self._empty(location, schema, [day for day, n in distance.items() if not found[n // 8] >> n % 8 & 1])
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(self.qualified(name))
        return int(metrics.get("rows", 0))

    def _empty(self, location: str, schema: T.StructType, days: list[str]) -> None:
        """Leave no rows in the partitions of ``days``."""
        if not days:
            return
        stored = self.spark.read.schema(schema).parquet(location).where(F.col("ingestion_date").isin(days))
        nothing = self.spark.createDataFrame([], schema).drop("ingestion_date")
        for row in stored.select("ingestion_date").distinct().collect():
            nothing.write.mode("overwrite").parquet(f"{location}/ingestion_date={row.ingestion_date}")

    def read_partitioned(self, name: str, schema: T.StructType) -> DataFrame:
        """Read a partitioned layer with its explicit schema (partition columns are not re-inferred)."""
        location = self.path("tables", name, "data")
        return self.spark.read.schema(schema).parquet(location)

    def append(self, name: str, rows: DataFrame, schema: T.StructType) -> None:
        """Append rows to the log ``name``; earlier rows are kept. Logs live at a fixed path, so a new process
        can read them back without the catalog (see ``read_log``)."""
        rows.select(*schema.fieldNames()).write.mode("append").parquet(self.path("logs", name))
        if self.exists(name):
            self.spark.catalog.refreshTable(self.qualified(name))

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        """An append-only log; empty when nothing was appended yet."""
        return read_or_empty(self.spark, self.path("logs", name), schema)
