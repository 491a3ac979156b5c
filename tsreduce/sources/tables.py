"""Schemas and readers for the input tables.

Every table is read with its declared schema, so nothing is inferred from
file footers or folder names.  Tables live as ``<dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw point store: one row per load of a point.
    "ts_points": _schema(("series_id", _S), ("ts_ms", _L), ("value", _D), ("loaded_at", _TS)),
    # Series catalog.
    "ts_refs": _schema(("series_id", _S), ("func_id", _S), ("created_at", _TS)),
    # Key/value metadata, one row per write.
    "ts_meta": _schema(("series_id", _S), ("name", _S), ("value", _S), ("dtype", _S),
                       ("updated_at", _TS)),
    # Named, ordered series lists.
    "ts_datasets": _schema(("dataset_name", _S), ("description", _S), ("created_at", _TS)),
    "ts_members": _schema(("dataset_name", _S), ("pos", _I), ("series_id", _S)),
    # Reduction requests and their progress log.
    "pca_requests": _schema(("request_id", _L), ("dataset_name", _S), ("params", _S),
                            ("submitted_at", _TS)),
    "list_requests": T.StructType([
        T.StructField("request_id", _L, True),
        T.StructField("ts_list", T.ArrayType(_schema(("series_id", _S), ("func_id", _S)), True), True),
        T.StructField("params", _S, True), T.StructField("submitted_at", _TS, True),
    ]),
    "run_log": _schema(("request_id", _L), ("step", _S), ("detail", _S), ("logged_at", _TS)),
    # Catalog of stored result tables.
    "stored_tables": _schema(("table_name", _S), ("title", _S), ("description", _S),
                             ("created_at", _TS)),
    # Shared tables used as extra series sources.
    "events": _schema(("event_id", _L), ("ts", _NTZ), ("user_id", _L), ("event_type", _S),
                      ("value", _D), ("props", _S)),
    "embeddings": T.StructType([
        T.StructField("vec_id", _L, True),
        T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
        T.StructField("label", _I, True),
    ]),
    "lineitem": _schema(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L),
                        ("l_linenumber", _I), ("l_quantity", _D), ("l_extendedprice", _D),
                        ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S),
                        ("l_linestatus", _S), ("l_shipdate", _NTZ)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
