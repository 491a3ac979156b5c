"""Output store layered over the read-only input tables.

The input folder is never written.  Everything a job creates goes to a store
root with these Parquet datasets:

- ``points/``        component points, partitioned by series_id; chunk numbers their time chunks
- ``metadata/``      metadata writes (series_id, name, value, dtype, updated_at),
                     partitioned by series_id; the latest write per key is current
- ``series/``        catalog entries (series_id, func_id, created_at, request_id),
                     partitioned by request_id
- ``tables/``        stored result tables, partitioned by table_name
- ``table_catalog/`` (table_name, title, description, created_at, request_id),
                     partitioned by request_id
- ``run_log/``       progress events; only ever appended to
- ``discarded/``     what stopped runs left behind: hidden from every reader until written again

Partitioned datasets are written with dynamic partition overwrite, so
rewriting a series or a request replaces what it left before instead of
duplicating it.  Schemas are always given on read, so numeric-looking
partition values stay strings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from tsreduce.sources.tables import SCHEMAS, Tables


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


POINT_SCHEMA = T.StructType([T.StructField("series_id", T.StringType()),
                             T.StructField("ts_ms", T.LongType()),
                             T.StructField("value", T.DoubleType()),
                             T.StructField("chunk", T.LongType())])
META_SCHEMA = SCHEMAS["ts_meta"]
SERIES_SCHEMA = T.StructType(SCHEMAS["ts_refs"].fields + [T.StructField("request_id", T.LongType())])
CATALOG_SCHEMA = T.StructType(SCHEMAS["stored_tables"].fields
                              + [T.StructField("request_id", T.LongType())])
RUN_LOG_SCHEMA = SCHEMAS["run_log"]
#: One row per output of a stopped run.  Names and tables that the input tables hold are set
#: only where the run had created them.
DISCARDED_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                                 T.StructField("series_id", T.StringType()),
                                 T.StructField("func_id", T.StringType()),
                                 T.StructField("table_name", T.StringType()),
                                 T.StructField("discarded_at", T.TimestampType())])
VARIANCE_SCHEMA = T.StructType([T.StructField("pc_id", T.IntegerType()),
                                T.StructField("pc", T.StringType()),
                                T.StructField("explained_variance", T.DoubleType()),
                                T.StructField("cumulative_explained_variance", T.DoubleType())])


class Store:
    """Output datasets under ``root``, read together with the base tables they extend."""

    def __init__(self, spark: SparkSession, root: str, base: Tables | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        if self._exists(name):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.createDataFrame([], schema)

    # -- writers ------------------------------------------------------------
    def _tasks(self) -> int:
        """Tasks that share the folders of a write.  Folders take time even where their rows are few."""
        return 2 * self.spark.sparkContext.defaultParallelism

    def _write_by_key(self, rows: DataFrame, name: str, by: str) -> None:
        self._write_partitioned(rows.repartition(self._tasks(), by), name, by)

    def _write_partitioned(self, df: DataFrame, name: str, by: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(by).parquet(self.path(name)))

    def _versions(self, name: str) -> dict[int, bool]:
        """The versions of a dataset that is replaced whole, and whether each was written to its end."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        top = path(self.path(name))
        fs = top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath() for f in fs.listStatus(top)] if fs.exists(top) else []
        return {int(p.getName().removeprefix("v")): fs.exists(path(p, "_SUCCESS")) for p in found}

    def write_version(self, rows: DataFrame, name: str, *by: str) -> None:
        """Replace a whole dataset by writing its next version.

        Readers take the latest version that was written to its end, so a run
        that stops half-way leaves the one before it in force.
        """
        number = max(self._versions(name), default=0) + 1
        rows.write.partitionBy(*by).parquet(f"{self.path(name)}/v{number}")

    def read_version(self, name: str, schema: str | T.StructType) -> DataFrame:
        """The current version of a dataset written by ``write_version``; empty if there is none."""
        done = [number for number, complete in self._versions(name).items() if complete]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/v{max(done)}")

    def write_points(self, points: DataFrame) -> None:
        """Write points laid out by series; the time chunks of one series lie in order."""
        tasks = max(self._tasks(), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        laid = points.select("series_id", "ts_ms", "value", "chunk").repartitionByRange(
            tasks, "series_id", "chunk", "ts_ms")
        self._write_partitioned(laid, "points", "series_id")

    def write_metadata(self, rows: DataFrame) -> None:
        """Upsert metadata writes; rows need series_id, name, value, dtype, updated_at."""
        self._write_by_key(rows.select(*[f.name for f in META_SCHEMA.fields]), "metadata", "series_id")

    def append_metadata(self, rows: DataFrame) -> None:
        """Add metadata writes without touching earlier ones."""
        (rows.select(*[f.name for f in META_SCHEMA.fields])
         .write.mode("append").partitionBy("series_id").parquet(self.path("metadata")))

    def write_series(self, rows: DataFrame) -> None:
        self._write_by_key(rows.select(*[f.name for f in SERIES_SCHEMA.fields]), "series", "request_id")

    def write_tables(self, rows: DataFrame) -> None:
        """Store result tables; rows need table_name and the variance columns."""
        cols = ["table_name"] + [f.name for f in VARIANCE_SCHEMA.fields]
        self._write_by_key(rows.select(*cols), "tables", "table_name")

    def write_catalog(self, rows: DataFrame) -> None:
        self._write_by_key(rows.select(*[f.name for f in CATALOG_SCHEMA.fields]), "table_catalog", "request_id")

    def write_run_log(self, rows: DataFrame) -> None:
        """Append progress events."""
        rows.select(*[f.name for f in RUN_LOG_SCHEMA.fields]).write.mode("append").parquet(self.path("run_log"))

    def discard(self, rows: DataFrame) -> None:
        """Hide the outputs in ``rows`` (columns of ``DISCARDED_SCHEMA``) that were written before."""
        rows.select(*[f.name for f in DISCARDED_SCHEMA.fields]).write.mode("append").parquet(self.path("discarded"))

    def _kept(self, own: DataFrame, key: str, written: str) -> DataFrame:
        """Rows of ``own`` that were not discarded after the time in column ``written``."""
        if not self._exists("discarded"):
            return own
        gone = self._discarded().where(F.col(key).isNotNull()).groupBy(key).agg(F.max("discarded_at").alias("gone_at"))
        return (own.join(gone, key, "left").where(F.col("gone_at").isNull() | (F.col(written) > F.col("gone_at")))
                .select(*own.columns))

    def _discarded(self) -> DataFrame:
        return self._read("discarded", DISCARDED_SCHEMA)

    # -- readers ------------------------------------------------------------
    def _own_series(self) -> DataFrame:
        own = self._read("series", SERIES_SCHEMA).select(*[f.name for f in SERIES_SCHEMA.fields])
        return self._kept(own, "request_id", "created_at")

    def _own_tables(self) -> DataFrame:
        own = self._read("table_catalog", CATALOG_SCHEMA).select(*[f.name for f in CATALOG_SCHEMA.fields])
        return self._kept(own, "request_id", "created_at")

    def points(self) -> DataFrame:
        """Points of the store's series; those of a discarded series count once it is registered again."""
        own = self._read("points", POINT_SCHEMA).select("series_id", "ts_ms", "value", "chunk")
        if not self._exists("discarded"):
            return own
        hidden = (self._discarded().select("series_id").distinct()
                  .join(self._own_series().select("series_id"), "series_id", "left_anti"))
        return own.join(hidden, "series_id", "left_anti").select(*own.columns)

    def all_points(self) -> DataFrame:
        """Raw points of the base table and the store's own series, as point rows.

        Store series have ids of their own, so their rows never compete with
        base rows under the current-row rule; they carry no load time.
        """
        own = self.points().drop("chunk").withColumn("loaded_at", F.lit(None).cast("timestamp"))
        return own if self.base is None else self.base.ts_points.unionByName(own)

    def metadata_writes(self) -> DataFrame:
        """Metadata writes of the store, plus the base table's when there is one."""
        own = self._kept(self._read("metadata", META_SCHEMA).select(*[f.name for f in META_SCHEMA.fields]),
                         "series_id", "updated_at")
        return own if self.base is None else self.base.ts_meta.unionByName(own)

    def series_catalog(self) -> DataFrame:
        """(series_id, func_id, created_at, request_id) of base and store entries."""
        own = self._own_series()
        if self.base is None:
            return own
        base = self.base.ts_refs.join(self._discarded().select("func_id"), "func_id", "left_anti").select(
            "series_id", "func_id", "created_at").withColumn("request_id", F.lit(None).cast("bigint"))
        # A name registered again by the store supersedes the base entry.
        return base.join(own.select("func_id"), "func_id", "left_anti").unionByName(own)

    def table_catalog(self) -> DataFrame:
        own = self._own_tables()
        if self.base is None:
            return own
        base = self.base.stored_tables.join(self._discarded().select("table_name"), "table_name", "left_anti").select(
            "table_name", "title", "description", "created_at").withColumn("request_id", F.lit(None).cast("bigint"))
        return base.join(own.select("table_name"), "table_name", "left_anti").unionByName(own)

    def tables(self) -> DataFrame:
        """Rows of all tables that the store's own catalog lists, with their table_name."""
        schema = T.StructType(VARIANCE_SCHEMA.fields + [T.StructField("table_name", T.StringType())])
        return self._read("tables", schema).join(self._own_tables().select("table_name"), "table_name", "left_semi")

    def table(self, name: str) -> DataFrame:
        """Rows of one stored table, read from its partition alone."""
        return self.tables().where(F.col("table_name") == F.lit(name)).select(*[f.name for f in VARIANCE_SCHEMA.fields])

    def run_log(self) -> DataFrame:
        own = self._read("run_log", RUN_LOG_SCHEMA).select(*[f.name for f in RUN_LOG_SCHEMA.fields])
        return own if self.base is None else self.base.run_log.unionByName(own)
