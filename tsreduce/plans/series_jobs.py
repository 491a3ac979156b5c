"""Jobs over the point store, metadata, catalogs and requests.

Each public function takes (spark, tables_dir) and returns a DataFrame; jobs
that store something write to a fresh folder under the shared scratch root
and return what they wrote, re-read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.operators import checks, current, profile, requests
from tsreduce.functions.columns import bad_value_reason
from tsreduce.operators.joins import broadcast_if_small, materialize
from tsreduce.operators.matrix import dataset_members, member_cells
from tsreduce.sources.store import META_SCHEMA, Store, fresh_dir
from tsreduce.sources.tables import Tables

DS = "dataset_name"


class TableNotFoundError(LookupError):
    """Raised when a stored result table does not exist."""


# -- points ------------------------------------------------------------------

def ingest_points_into(store: Store, raw: DataFrame) -> DataFrame:
    """Write the current points of a raw point table, clean and quarantined, in one pass.

    The raw rows are range-partitioned by (series_id, ts_ms) once; that
    partitioning serves both the current-row aggregation and the series
    layout of the written store, so the job shuffles the points only once.
    Every current row is written once, under ``status=clean`` or
    ``status=quarantine`` and then by series.  A rerun replaces all earlier
    output.  Returns the clean store re-read.
    """
    laid = raw.repartitionByRange("series_id", "ts_ms")
    cur = current.current_points(laid).withColumn("reason", bad_value_reason(F.col("value")))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    store.write_version(cur.select("series_id", "ts_ms", "value", "reason", status.alias("status")),
                        "ingested", "status", "series_id")
    return ingested_points(store)


INGESTED_SCHEMA = "ts_ms bigint, value double, reason string, status string, series_id string"


def ingested_points(store: Store) -> DataFrame:
    """Clean points written by ``ingest_points_into``: series_id, ts_ms, value."""
    return (store.read_version("ingested", INGESTED_SCHEMA).where("status = 'clean'")
            .select("series_id", "ts_ms", "value"))


def ingested_quarantine(store: Store) -> DataFrame:
    """Quarantined current points: series_id, ts_ms, value, reason ('null' or 'non_finite')."""
    return (store.read_version("ingested", INGESTED_SCHEMA).where("status = 'quarantine'")
            .select("series_id", "ts_ms", "value", "reason"))


def ingest_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw points into a fresh clean store: one current finite value per key."""
    store = Store(spark, fresh_dir(spark, "ingest_points"))
    return ingest_points_into(store, Tables(spark, tables_dir).ts_points)


def count_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean points per series."""
    return profile.count_points(current.clean_points(Tables(spark, tables_dir).ts_points))


def profile_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, modal period and count of each series' distinct timestamps."""
    t = Tables(spark, tables_dir)
    return profile.profile_series(t.ts_points)


def approx_profile_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact span and approximate distinct count of timestamps per series, in one pass."""
    return profile.approx_profile_series(Tables(spark, tables_dir).ts_points)


def standardize_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series z-scores of the clean points."""
    return profile.standardize(current.clean_points(Tables(spark, tables_dir).ts_points))


def chunk_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk of 50,000 grid steps from the series start for every clean point."""
    t = Tables(spark, tables_dir)
    grid = current.read_metadata(t.ts_meta)
    return profile.chunk_by_time(current.clean_points(t.ts_points), grid, t.ts_meta.count())


def metadata_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid metadata values that disagree with the series' points."""
    t = Tables(spark, tables_dir)
    stored = current.read_metadata(t.ts_meta)
    observed = profile.profile_series(t.ts_points)
    return profile.metadata_drift(stored, observed)


# -- metadata ----------------------------------------------------------------

def ingest_metadata_into(store: Store, writes: DataFrame) -> DataFrame:
    """Upsert metadata writes and return the current entry of every (series_id, name), re-read.

    The store keeps the latest write of each key; a write older than the stored
    one changes nothing.
    """
    known = store.read_version("metadata_current", META_SCHEMA)
    store.write_version(current.latest_writes(known.unionByName(writes.select(*known.columns))),
                        "metadata_current")
    return current.current_metadata(store.read_version("metadata_current", META_SCHEMA))


def ingest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert raw metadata writes into a fresh current key/value store."""
    store = Store(spark, fresh_dir(spark, "ingest_metadata"))
    return ingest_metadata_into(store, Tables(spark, tables_dir).ts_meta)


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid metadata of every series in the metadata table, as integers."""
    return current.read_metadata(Tables(spark, tables_dir).ts_meta)


def backfill_into(store: Store, points: DataFrame) -> DataFrame:
    """Write profile values for grid keys a series lacks; return the written keys.

    ``store`` must carry the base tables so current metadata includes them.
    """
    prof = profile.profile_series(points)
    grid = current.read_metadata(store.metadata_writes())
    j = prof.join(grid.select("series_id", *[F.col(c).alias(f"m_{c}") for c in
                                             ("start_ms", "end_ms", "period_ms", "n_points")]),
                  "series_id", "left")
    keys = [("start_date", "start_ms", "date"), ("end_date", "end_ms", "date"),
            ("ref_period", "period_ms", "number"), ("nb_points", "n_points", "number")]
    rows = F.explode(F.array(*[
        F.when(F.col(f"m_{c}").isNull() & F.col(c).isNotNull(),
               F.struct(F.lit(n).alias("name"), F.col(c).cast("string").alias("value"),
                        F.lit(d).alias("dtype")))
        for n, c, d in keys]))
    written = (j.select("series_id", rows.alias("r")).where(F.col("r").isNotNull())
               .select("series_id", "r.name", "r.value", "r.dtype")
               .withColumn("updated_at", F.lit(datetime.now(timezone.utc)).cast("timestamp")))
    out_path = store.path(f"backfill-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")
    written.write.mode("errorifexists").parquet(out_path)
    batch = store.spark.read.schema(
        "series_id string, name string, value string, dtype string, updated_at timestamp"
    ).parquet(out_path)
    store.append_metadata(batch)
    return batch.select("series_id", "name", "value", "dtype")


def backfill_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing start, end, period and count metadata from the points."""
    t = Tables(spark, tables_dir)
    store = Store(spark, fresh_dir(spark, "backfill_profiles"), base=t)
    return backfill_into(store, t.ts_points)


# -- datasets ----------------------------------------------------------------

def read_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current points of every member, bounded by its dataset's pos-0 start and end dates.

    The bounds are applied to the raw rows: the widest ones reach the file scan,
    and each series' own ones drop rows before the current-row shuffle.  A key
    lies inside or outside as a whole, so its current row stays the same.
    """
    t = Tables(spark, tables_dir)
    n_members = t.ts_members.count()
    members = dataset_members(t.ts_members)
    grid = current.read_metadata(t.ts_meta)
    bounds = materialize(members.where(F.col("pos") == 0).join(grid, "series_id")
                         .where(F.col("start_ms") <= F.col("end_ms"))
                         .select(DS, F.col("start_ms").alias("lo"), F.col("end_ms").alias("hi")))
    bounded = members.join(broadcast_if_small(bounds, n_members * 160), DS)
    first, last = bounds.agg(F.min("lo"), F.max("hi")).first()
    spans = bounded.groupBy("series_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    raw = (t.ts_points.where(F.col("ts_ms").between(first, last))
           .join(broadcast_if_small(spans, n_members * 96), "series_id")
           .where(F.col("ts_ms").between(F.col("lo"), F.col("hi"))))
    cells = member_cells(bounded, current.current_points(raw), n_members)
    return (cells.join(broadcast_if_small(bounds, n_members * 160), DS)
            .where(F.col("ts_ms").between(F.col("lo"), F.col("hi")))
            .select(DS, "pos", "series_id", "ts_ms", "value"))


def check_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members lacking the dates or the period needed for alignment."""
    t = Tables(spark, tables_dir)
    return checks.check_metadata(dataset_members(t.ts_members), current.read_metadata(t.ts_meta))


def check_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: aligned with pos 0's metadata grid, or the first offending member."""
    t = Tables(spark, tables_dir)
    return checks.check_alignment(dataset_members(t.ts_members), current.read_metadata(t.ts_meta),
                                  t.ts_members.count())


def grid_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells, bad values and repeated raw rows of every dataset's matrix."""
    t = Tables(spark, tables_dir)
    n_members = t.ts_members.count()
    members = dataset_members(t.ts_members)
    raw = t.ts_points.join(broadcast_if_small(members.select("series_id").distinct(),
                                              n_members * 64), "series_id", "left_semi")
    cur = current.current_points(raw)
    raw_counts = raw.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_raw"))
    cur_counts = cur.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_cur"))
    return checks.grid_completeness(members, member_cells(members, cur, n_members),
                                    raw_counts, cur_counts, n_members)


def dataset_series_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset's ordered series list with functional names."""
    t = Tables(spark, tables_dir)
    return checks.dataset_series_list(dataset_members(t.ts_members), t.ts_refs)


# -- names and tables ----------------------------------------------------------

def name_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output series names of every request with a valid k and pattern."""
    parsed = requests.parse_requests(Tables(spark, tables_dir).pca_requests)
    return requests.name_components(parsed)


def check_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output names of each request that already exist in the series catalog."""
    t = Tables(spark, tables_dir)
    names = requests.name_components(requests.parse_requests(t.pca_requests))
    return requests.name_conflicts(names, t.ts_refs)


def resolve_names(refs: DataFrame, names: DataFrame) -> DataFrame:
    """(func_id, series_id or null) for each distinct name in ``names`` (column func_id)."""
    return (names.select("func_id").distinct()
            .join(refs.select("func_id", "series_id"), "func_id", "left"))


def resolve_func_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids of the output names the submitted requests would create."""
    t = Tables(spark, tables_dir)
    names = requests.name_components(requests.parse_requests(t.pca_requests))
    return resolve_names(t.ts_refs, names)


def read_table_entry(catalog: DataFrame, name: str) -> DataFrame:
    """Catalog row of the table named exactly ``name``; TableNotFoundError if there is none."""
    row = catalog.where(F.col("table_name") == F.lit(name)).select(
        "table_name", "title", "description", "created_at")
    if row.limit(1).count() == 0:
        raise TableNotFoundError(f"table {name!r} does not exist")
    return row


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entry of the stored table that the earliest request names.

    The earliest request (by submission time, then id) whose table_name
    matches a stored table is looked up; with none, the earliest request's
    table name is looked up and the not-found error is raised.
    """
    t = Tables(spark, tables_dir)
    parsed = requests.parse_requests(t.pca_requests).where(F.col("table_name").isNotNull())
    hit = (parsed.join(t.stored_tables.select("table_name"), "table_name", "left_semi")
           .orderBy("submitted_at", "request_id").select("table_name").limit(1).collect())
    if not hit:
        first = parsed.orderBy("submitted_at", "request_id").select("table_name").limit(1).collect()
        if not first:
            raise TableNotFoundError("no request names a table")
        hit = first
    return read_table_entry(t.stored_tables, hit[0]["table_name"])


# -- reference SQL (DuckDB, over the input tables registered under their names) --

# Current point per (series_id, ts_ms): latest load, then greatest value
# (null lowest, NaN highest), as one CTE body.
CURRENT_POINTS_CTE = """
cur AS (
  SELECT series_id, ts_ms, value FROM (
    SELECT series_id, ts_ms, value,
           row_number() OVER (PARTITION BY series_id, ts_ms
                              ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM ts_points) WHERE rn = 1)"""

FINITE = "value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)"

# Current metadata entry per (series_id, name) with the integer reading of grid keys.
CURRENT_METADATA_CTE = """
cm AS (
  SELECT series_id, name, trim(value) AS value, dtype,
         CASE WHEN name IN ('start_date', 'end_date', 'ref_period', 'nb_points')
              THEN try_cast(trunc(try_cast(trim(value) AS DECIMAL(38, 9))) AS BIGINT) END
           AS num_value
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, name
                                     ORDER BY updated_at DESC, value DESC NULLS LAST,
                                              dtype DESC NULLS LAST) AS rn
        FROM ts_meta) WHERE rn = 1)"""

GRID_METADATA_CTE = CURRENT_METADATA_CTE + """,
gm AS (
  SELECT series_id,
         max(CASE WHEN name = 'start_date' THEN num_value END) AS start_ms,
         max(CASE WHEN name = 'end_date' THEN num_value END) AS end_ms,
         max(CASE WHEN name = 'ref_period' THEN num_value END) AS period_ms,
         max(CASE WHEN name = 'nb_points' THEN num_value END) AS n_points
  FROM cm GROUP BY series_id)"""

INGEST_POINTS_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT series_id, ts_ms, value FROM cur WHERE {FINITE}"""

COUNT_POINTS_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT series_id, count(*) AS n_points FROM cur WHERE {FINITE} GROUP BY series_id"""

PROFILE_SERIES_SQL = """
WITH k AS (SELECT DISTINCT series_id, ts_ms FROM ts_points),
g AS (SELECT series_id, ts_ms - lag(ts_ms) OVER (PARTITION BY series_id ORDER BY ts_ms) AS gap
      FROM k),
c AS (SELECT series_id, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY ALL),
p AS (SELECT series_id, gap FROM (
        SELECT series_id, gap,
               row_number() OVER (PARTITION BY series_id ORDER BY n DESC, gap ASC) AS rn
        FROM c) WHERE rn = 1)
SELECT k.series_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, any_value(p.gap) AS period_ms,
       count(*) AS n_points
FROM k LEFT JOIN p USING (series_id) GROUP BY k.series_id"""

INGEST_METADATA_SQL = f"""
WITH {CURRENT_METADATA_CTE}
SELECT series_id, name, value, dtype, num_value FROM cm"""

READ_METADATA_SQL = f"""
WITH {GRID_METADATA_CTE}
SELECT series_id, start_ms, end_ms, period_ms, n_points FROM gm"""

CHUNK_BY_TIME_SQL = f"""
WITH {CURRENT_POINTS_CTE}, {GRID_METADATA_CTE}
SELECT c.series_id, c.ts_ms,
       CAST(floor((c.ts_ms - g.start_ms) / (g.period_ms * 50000.0)) AS BIGINT) AS chunk
FROM cur c JOIN gm g USING (series_id)
WHERE {FINITE.replace('value', 'c.value')} AND g.start_ms IS NOT NULL AND g.period_ms > 0"""

METADATA_DRIFT_SQL = f"""
WITH {GRID_METADATA_CTE},
k AS (SELECT DISTINCT series_id, ts_ms FROM ts_points),
g AS (SELECT series_id, ts_ms - lag(ts_ms) OVER (PARTITION BY series_id ORDER BY ts_ms) AS gap
      FROM k),
c AS (SELECT series_id, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY ALL),
p AS (SELECT series_id, gap FROM (
        SELECT series_id, gap,
               row_number() OVER (PARTITION BY series_id ORDER BY n DESC, gap ASC) AS rn
        FROM c) WHERE rn = 1),
o AS (SELECT k.series_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
             any_value(p.gap) AS period_ms, count(*) AS n_points
      FROM k LEFT JOIN p USING (series_id) GROUP BY k.series_id),
pairs AS (
  SELECT series_id, 'start_date' AS name, gm.start_ms AS stored, o.start_ms AS observed
    FROM gm JOIN o USING (series_id)
  UNION ALL SELECT series_id, 'end_date', gm.end_ms, o.end_ms FROM gm JOIN o USING (series_id)
  UNION ALL SELECT series_id, 'ref_period', gm.period_ms, o.period_ms
    FROM gm JOIN o USING (series_id)
  UNION ALL SELECT series_id, 'nb_points', gm.n_points, o.n_points
    FROM gm JOIN o USING (series_id))
SELECT series_id, name, stored, observed FROM pairs
WHERE stored IS NOT NULL AND observed IS NOT NULL AND stored <> observed"""

READ_SERIES_SQL = f"""
WITH {CURRENT_POINTS_CTE}, {GRID_METADATA_CTE},
b AS (SELECT m.dataset_name, g.start_ms AS lo, g.end_ms AS hi
      FROM ts_members m JOIN gm g USING (series_id)
      WHERE m.pos = 0 AND g.start_ms IS NOT NULL AND g.end_ms IS NOT NULL)
SELECT m.dataset_name, m.pos, m.series_id, c.ts_ms, c.value
FROM ts_members m JOIN b USING (dataset_name) JOIN cur c USING (series_id)
WHERE c.ts_ms BETWEEN b.lo AND b.hi"""

CHECK_METADATA_SQL = f"""
WITH {GRID_METADATA_CTE}
SELECT m.dataset_name, m.pos, m.series_id,
       CASE WHEN g.start_ms IS NULL OR g.end_ms IS NULL THEN 'missing_dates'
            WHEN g.period_ms IS NULL THEN 'missing_period' END AS reason
FROM ts_members m LEFT JOIN gm g USING (series_id)"""

CHECK_ALIGNMENT_SQL = f"""
WITH {GRID_METADATA_CTE},
mg AS (SELECT m.dataset_name, m.pos, g.start_ms, g.end_ms, g.period_ms,
              CASE WHEN g.start_ms IS NULL OR g.end_ms IS NULL THEN 'missing_dates'
                   WHEN g.period_ms IS NULL THEN 'missing_period' END AS reason
       FROM ts_members m LEFT JOIN gm g USING (series_id)),
f AS (SELECT dataset_name, start_ms AS s0, end_ms AS e0, period_ms AS p0 FROM mg WHERE pos = 0),
x AS (SELECT mg.dataset_name, mg.pos,
             CASE WHEN reason IS NOT NULL THEN reason
                  WHEN pos > 0 AND start_ms IS DISTINCT FROM s0 THEN 'start'
                  WHEN pos > 0 AND end_ms IS DISTINCT FROM e0 THEN 'end'
                  WHEN pos > 0 AND period_ms IS DISTINCT FROM p0 THEN 'period' END AS fail
      FROM mg LEFT JOIN f USING (dataset_name)),
b AS (SELECT dataset_name, pos, fail FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY pos) AS rn
        FROM x WHERE fail IS NOT NULL) WHERE rn = 1)
SELECT d.dataset_name, coalesce(b.fail, 'aligned') AS status, b.pos AS bad_pos,
       CASE WHEN b.fail IS NULL THEN f.s0 END AS start_ms,
       CASE WHEN b.fail IS NULL THEN f.e0 END AS end_ms,
       CASE WHEN b.fail IS NULL THEN f.p0 END AS period_ms
FROM (SELECT DISTINCT dataset_name FROM ts_members) d
LEFT JOIN b USING (dataset_name) LEFT JOIN f USING (dataset_name)"""

GRID_COMPLETENESS_SQL = f"""
WITH {CURRENT_POINTS_CTE},
cells AS (SELECT m.dataset_name, m.pos, c.ts_ms, c.value
          FROM ts_members m JOIN cur c USING (series_id)),
g AS (SELECT dataset_name, count(DISTINCT ts_ms) AS n_ts, count(*) AS present,
             sum(CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN 1 ELSE 0 END) AS bad
      FROM cells GROUP BY dataset_name),
raw AS (SELECT series_id, count(*) AS n_raw, count(DISTINCT ts_ms) AS n_cur
        FROM ts_points GROUP BY series_id),
mem AS (SELECT dataset_name, count(*) AS n_series,
               sum(coalesce(n_raw, 0) - coalesce(n_cur, 0)) AS rep
        FROM ts_members LEFT JOIN raw USING (series_id) GROUP BY dataset_name)
SELECT mem.dataset_name, CAST(n_series AS INTEGER) AS n_series,
       CAST(coalesce(n_ts, 0) AS BIGINT) AS n_timestamps,
       CAST(n_series * coalesce(n_ts, 0) - coalesce(present, 0) AS BIGINT) AS missing_cells,
       CAST(coalesce(bad, 0) AS BIGINT) AS bad_cells, CAST(rep AS BIGINT) AS repeated_rows
FROM mem LEFT JOIN g USING (dataset_name)"""

DATASET_SERIES_LIST_SQL = """
SELECT m.dataset_name, m.pos, m.series_id, r.func_id,
       count(*) OVER (PARTITION BY m.dataset_name, m.series_id) > 1 AS listed_twice
FROM ts_members m LEFT JOIN ts_refs r USING (series_id)"""

# Output names of requests whose params are a JSON object with an integer
# n_components >= 1 and an absent, null or string fid_pattern.
NAME_COMPONENTS_CTE = """
ok AS (
  SELECT request_id, CAST(json_extract(params, '$.n_components') AS BIGINT) AS k,
         CASE WHEN json_type(params, '$.fid_pattern') = 'VARCHAR'
              THEN json_extract_string(params, '$.fid_pattern') ELSE 'PC{pc_id}' END AS pattern
  FROM (SELECT * FROM pca_requests WHERE json_valid(params))
  WHERE json_type(params) = 'OBJECT'
    AND json_type(params, '$.n_components') IN ('UBIGINT', 'BIGINT')
    AND (json_type(params, '$.fid_pattern') IS NULL
         OR json_type(params, '$.fid_pattern') IN ('NULL', 'VARCHAR'))),
names AS (
  SELECT request_id, CAST(pc_id AS INTEGER) AS pc_id,
         CASE WHEN contains(pattern, '{pc_id}')
              THEN replace(pattern, '{pc_id}', CAST(pc_id AS VARCHAR))
              ELSE pattern || '_PC' || CAST(pc_id AS VARCHAR) END AS func_id
  FROM ok, generate_series(1, ok.k) AS s(pc_id)
  WHERE ok.k >= 1)"""

NAME_COMPONENTS_SQL = f"""
WITH {NAME_COMPONENTS_CTE}
SELECT request_id, pc_id, func_id FROM names"""

CHECK_NAME_CONFLICTS_SQL = f"""
WITH {NAME_COMPONENTS_CTE}
SELECT request_id, pc_id, func_id FROM names
WHERE func_id IN (SELECT func_id FROM ts_refs)"""

RESOLVE_FUNC_IDS_SQL = f"""
WITH {NAME_COMPONENTS_CTE}
SELECT n.func_id, r.series_id FROM (SELECT DISTINCT func_id FROM names) n
LEFT JOIN ts_refs r USING (func_id)"""
