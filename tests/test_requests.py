"""Request parsing, naming and argument rules on made-up requests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tsreduce.operators import requests as R

NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Made-up request parameters covering each rule.
CASES = [
    (1, "ds", '{"n_components": 2, "table_name": "t1"}', None),
    (2, "ds", '{"n_components": 2, "table_name": "t1"', 0),          # truncated JSON
    (3, "ds", '[1, 2]', 0),                                           # not an object
    (4, None, '{"n_components": 2, "table_name": "t2"}', 1),
    (5, "DS", '{"n_components": 2, "table_name": "t3"}', 2),          # case counts
    (6, "ds", '{"table_name": "t4"}', 3),
    (7, "ds", '{"n_components": 2.0, "table_name": "t5"}', 3),
    (8, "ds", '{"n_components": "2", "table_name": "t6"}', 3),
    (9, "ds", '{"n_components": true, "table_name": "t7"}', 3),
    (10, "ds", '{"n_components": 2e0, "table_name": "t8"}', 3),
    (11, "ds", '{"n_components": 0, "table_name": "t9"}', 4),
    (12, "ds", '{"n_components": 3, "table_name": "t10"}', 4),       # k >= M
    (13, "ds", '{"n_components": 2, "table_name": 5}', 5),
    (14, "ds", '{"n_components": 2, "table_name": "a b"}', 6),
    (15, "ds", '{"n_components": 2, "table_name": "x\\n"}', 6),
    (16, "ds", '{"n_components": 2, "table_name": ""}', 6),
    (17, "ds", '{"n_components": 2, "table_name": "taken"}', 7),
    (18, "ds", '{"n_components": 2, "table_name": "t11", "nb_points_by_chunk": -100}', 8),
    (19, "ds", '{"n_components": 2, "table_name": "t12", "nb_points_by_chunk": "a"}', 8),
    (20, "ds", '{"n_components": 2, "table_name": "t13", "fid_pattern": 7}', 10),
    (21, "ds", '{"n_components": 2, "table_name": "t14", "fid_pattern": null}', None),
    (22, "ds", '{"n_components": 2, "table_name": "t-15", "nb_points_by_chunk": 10}', None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    reqs = spark.createDataFrame([(i, d, p, NOW) for i, d, p, _ in CASES],
                                 "request_id bigint, dataset_name string, params string, "
                                 "submitted_at timestamp")
    widths = spark.createDataFrame([("ds", 3)], "dataset_name string, n_series bigint")
    stored = spark.createDataFrame([("taken",)], "table_name string")
    return R.static_rules(R.parse_requests(reqs), widths, stored)


def test_rules_in_order(parsed):
    got = {r.request_id: r.rule for r in parsed.select("request_id", "rule").collect()}
    assert got == {i: rule for i, _, _, rule in CASES}


def test_error_classes(parsed):
    got = {r.request_id: r.e for r in parsed.select("request_id",
                                                   R.error_of(parsed.rule).alias("e")).collect()}
    assert got[2] == "TypeError" and got[5] == "ValueError" and got[20] == "TypeError"
    assert got[1] is None


def test_names_from_patterns(spark):
    reqs = spark.createDataFrame([
        (1, "ds", '{"n_components": 2}', NOW),
        (2, "ds", '{"n_components": 2, "fid_pattern": "a"}', NOW),
        (3, "ds", '{"n_components": 1, "fid_pattern": "x{pc_id}y{pc_id}{z}"}', NOW),
        (4, "ds", '{"n_components": 1, "fid_pattern": "Été {pc_id}"}', NOW),
        (5, "ds", '{"n_components": 0}', NOW),
        (6, "ds", '{"n_components": 2, "fid_pattern": 3}', NOW),
    ], "request_id bigint, dataset_name string, params string, submitted_at timestamp")
    names = {(r.request_id, r.pc_id): r.func_id
             for r in R.name_components(R.parse_requests(reqs)).collect()}
    assert names == {(1, 1): "PC1", (1, 2): "PC2", (2, 1): "a_PC1", (2, 2): "a_PC2",
                     (3, 1): "x1y1{z}", (4, 1): "Été 1"}
