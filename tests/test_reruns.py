"""Jobs run twice into one store, and series without any change (all rows are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from tsreduce.operators import requests
from tsreduce.plans import  series_jobs
from tsreduce.sources.store import Store, fresh_dir
from tsreduce.sources.tables import SCHEMAS

T = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_corrected_points_replace_earlier_output(spark):
    store = Store(spark, fresh_dir(spark, "ingest"))

    def ingest(*rows):
        raw = spark.createDataFrame([(*r, T) for r in rows], SCHEMAS["ts_points"])
        clean = series_jobs.ingest_points_into(store, raw)
        bad = series_jobs.ingested_quarantine(store)
        return (sorted((r.series_id, r.ts_ms, r.value) for r in clean.collect()),
                sorted((r.series_id, r.ts_ms, r.reason) for r in bad.collect()))

    assert ingest(("a", 1, None), ("b", 1, 2.0)) == ([("b", 1, 2.0)], [("a", 1, "null")])
    assert ingest(("a", 1, 5.0)) == ([("a", 1, 5.0)], [])
    assert ingest(("a", 1, float("nan"))) == ([], [("a", 1, "non_finite")])
    assert ingest() == ([], [])


def test_metadata_writes_are_merged_with_stored_ones(spark):
    store = Store(spark, fresh_dir(spark, "metadata"))

    def ingest(*rows):
        writes = spark.createDataFrame([(s, n, v, "number", T + timedelta(hours=h)) for s, n, v, h in rows],
                                       SCHEMAS["ts_meta"])
        return {(r.series_id, r.name): (r.value, r.num_value)
                for r in series_jobs.ingest_metadata_into(store, writes).collect()}

    ingest(("a", "ref_period", " 1000.9999999999 ", 1), ("a", "nb_points", "5", 1))
    found = ingest(("a", "nb_points", "6", 2), ("b", "unit", "V", 0), ("a", "ref_period", "7", 0))
    assert found == {("a", "ref_period"): ("1000.9999999999", 1000), ("a", "nb_points"): ("6", 6),
                     ("b", "unit"): ("V", None)}


def test_names_of_large_requests_come_in_blocks(spark):
    reqs = spark.createDataFrame([(1, "D", json.dumps({"n_components": 150_000}), T),
                                  (2, "D", json.dumps({"n_components": 3_000_000_000}), T)], SCHEMAS["pca_requests"])
    names = requests.name_components(requests.parse_requests(reqs))
    found = names.selectExpr("count(*) n", "count(distinct func_id) d", "min(pc_id) a", "max(pc_id) b").first()
    assert tuple(found) == (150_000, 150_000, 1, 150_000)
