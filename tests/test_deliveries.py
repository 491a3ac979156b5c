"""Delivery counts after stops at each point of a micro-batch."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

import duckdb
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tsreduce.sources.store import fresh_dir
from tsreduce.sources.tables import SCHEMAS
from tsreduce.streaming.deliveries import DELIVERY_COUNTS_SQL, count_deliveries, delivery_counts

T = datetime(2026, 1, 1, 22, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def source(spark):
    """Made-up rows in four files: repeated rows, bad values, several days."""
    values = [1.0, None, float("nan"), float("inf"), 2.0]
    rows = [(f"s{i % 3} ", i // 2 * 10, values[i % 5], T + timedelta(hours=i // 8)) for i in range(80)]
    path = fresh_dir(spark, "deliveries-source")
    spark.createDataFrame(rows + rows[:9], SCHEMAS["ts_points"]).repartition(4).write.parquet(path)
    return path


def counted(frame):
    rows = frame.toPandas() if hasattr(frame, "toPandas") else frame
    return sorted((r.series_id, str(r.load_day)[:10], r.n_rows, r.n_bad) for r in rows.itertuples())


@pytest.fixture(scope="module")
def expected(source):
    with duckdb.connect() as con:
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW ts_points AS SELECT * FROM '{source.removeprefix('file:')}/*.parquet'")
        return counted(con.execute(DELIVERY_COUNTS_SQL).df())


def test_stops_within_a_batch(spark, source, expected):
    root = fresh_dir(spark, "deliveries")
    for batch, step in enumerate(("read", "counted", "marked")):
        def stop(*now, at=(batch, step)):
            if now == at:
                raise InterruptedError(at)
        with pytest.raises(StreamingQueryException):
            count_deliveries(spark, source, root, on_step=stop).awaitTermination()
        assert sum(r[2] for r in counted(delivery_counts(spark, root))) < 89
    count_deliveries(spark, source, root).awaitTermination()
    assert counted(delivery_counts(spark, root)) == expected


def test_stop_between_batches(spark, source, expected):
    root = fresh_dir(spark, "deliveries")
    query = count_deliveries(spark, source, root, trigger={"processingTime": "1 day"})
    while not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    assert 0 < sum(r[2] for r in counted(delivery_counts(spark, root))) < 89
    count_deliveries(spark, source, root, files_per_batch=3).awaitTermination()
    assert counted(delivery_counts(spark, root)) == expected
