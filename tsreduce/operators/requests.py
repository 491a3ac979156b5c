"""Reduction requests: parameter parsing, output naming and argument checks.

``params`` is JSON text as submitted.  It is parsed once on the JVM into a
variant; the variant's type tells integers from strings and booleans, and the
raw JSON text tells an integer from a number written with a fraction or an
exponent.

Rules, in the order they are checked (the first failure wins):

====  ==========  ======================================================
rule  error       fails when
====  ==========  ======================================================
0     TypeError   params is not a JSON object
1     TypeError   dataset_name is null
2     ValueError  no dataset has exactly that name, or it has no members
3     TypeError   n_components missing, null, or not a JSON integer
4     ValueError  k < 1 or k >= M (member rows)
5     TypeError   table_name is not a JSON string
6     ValueError  table_name empty or not only ASCII letters, digits, - and _
7     ValueError  table_name names an existing table
8     TypeError   nb_points_by_chunk present but not an integer >= 1
10    TypeError   fid_pattern present, not null and not a string
11    NameError   an output name already exists in the series catalog
12    ValueError  a member fails the metadata alignment check
====  ==========  ======================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsreduce.functions.columns import DEFAULT_PATTERN, TABLE_NAME_REGEX, pc_name

RULE_ERRORS = {0: "TypeError", 1: "TypeError", 2: "ValueError", 3: "TypeError",
               4: "ValueError", 5: "TypeError", 6: "ValueError", 7: "ValueError",
               8: "TypeError", 10: "TypeError", 11: "NameError", 12: "ValueError"}

_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def _vtype(key: str) -> Column:
    """Variant type name of a top-level key; null when the key is absent."""
    return F.expr(f"schema_of_variant(__v:{key})")


def _present(key: str) -> Column:
    return F.expr(f"__v:{key}").isNotNull()


def _is_json_null(key: str) -> Column:
    return F.coalesce(F.expr(f"is_variant_null(__v:{key})"), F.lit(False))


def _is_integer(key: str) -> Column:
    """True when the key holds a JSON integer written without fraction or exponent."""
    raw = F.get_json_object(F.col("params"), f"$.{key}")
    return F.coalesce(_vtype(key).rlike(_INTEGRAL) & raw.rlike(r"^-?[0-9]+$"), F.lit(False))


#: Output names of one request that are made from one row.
NAME_BLOCK = 1 << 16


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed view of each request's parameters.

    Output columns: request_id, dataset_name, submitted_at, params, is_object,
    k_is_int, k (null when not an integer or beyond bigint), k_negative,
    table_is_str, table_name, chunk_present, chunk_ok, chunk_points (null unless
    chunk_ok and within bigint), pattern_ok, pattern.
    """
    v = requests.withColumn("__v", F.expr("try_parse_json(params)"))
    is_obj = F.coalesce(F.expr("schema_of_variant(__v)").startswith("OBJECT"), F.lit(False))
    k_raw = F.get_json_object(F.col("params"), "$.n_components")
    k_int = is_obj & _is_integer("n_components")
    table_str = is_obj & F.coalesce(_vtype("table_name") == "STRING", F.lit(False))
    chunk_int = _is_integer("nb_points_by_chunk")
    chunk_val = F.get_json_object(F.col("params"), "$.nb_points_by_chunk")
    pat_type = _vtype("fid_pattern")
    pattern_ok = is_obj & (~_present("fid_pattern") | _is_json_null("fid_pattern")
                           | F.coalesce(pat_type == "STRING", F.lit(False)))
    pattern = F.when(pattern_ok & _present("fid_pattern") & ~_is_json_null("fid_pattern"),
                     F.expr("variant_get(__v, '$.fid_pattern', 'string')")).otherwise(
        F.when(pattern_ok, F.lit(DEFAULT_PATTERN)))
    return v.select(
        "request_id", "dataset_name", "submitted_at", "params",
        is_obj.alias("is_object"),
        k_int.alias("k_is_int"),
        F.when(k_int, k_raw.try_cast("bigint")).alias("k"),
        (k_int & k_raw.startswith("-")).alias("k_negative"),
        table_str.alias("table_is_str"),
        F.when(table_str, F.expr("variant_get(__v, '$.table_name', 'string')")).alias("table_name"),
        (is_obj & _present("nb_points_by_chunk")).alias("chunk_present"),
        (chunk_int & F.coalesce(chunk_val.try_cast("decimal(38,0)") >= 1, F.lit(False)))
        .alias("chunk_ok"),
        F.when(chunk_int, chunk_val.try_cast("bigint")).alias("chunk_points"),
        pattern_ok.alias("pattern_ok"),
        pattern.alias("pattern"))


def has_names(parsed: DataFrame) -> DataFrame:
    """Requests with a usable pattern and a k of at least 1 that pc_id, an int, can count to."""
    return parsed.where(F.col("k_is_int") & F.col("k").between(1, 2**31 - 1) & F.col("pattern_ok"))


def name_components(parsed: DataFrame) -> DataFrame:
    """Output names of each request that ``has_names``: request_id, pc_id, func_id.

    Numbers are made in blocks, so no row holds all numbers of a large request.
    """
    block = F.col("block")
    return (has_names(parsed)
            .select("request_id", "pattern", "k", F.explode(F.expr(f"sequence(1L, k, {NAME_BLOCK}L)")).alias("block"))
            .select("request_id", "pattern",
                    F.explode(F.sequence(block, F.least("k", block + (NAME_BLOCK - 1)))).alias("pc_id"))
            .select("request_id", F.col("pc_id").cast("int").alias("pc_id"),
                    pc_name(F.col("pattern"), F.col("pc_id")).alias("func_id")))


def name_conflicts(names: DataFrame, taken: DataFrame) -> DataFrame:
    """Rows of ``names`` whose func_id equals a taken name exactly (column func_id)."""
    return names.join(taken.select("func_id").distinct(), "func_id", "left_semi").select(
        "request_id", "pc_id", "func_id")


def static_rules(parsed: DataFrame, widths: DataFrame, stored: DataFrame) -> DataFrame:
    """Rules 0 to 10 for every request.

    ``widths``: dataset_name, n_series (member rows) for every ts_datasets row.
    ``stored``: table_name of existing tables.
    Adds columns n_series, table_taken and rule (null when rules 0-10 pass).
    """
    j = (parsed.join(widths.select("dataset_name", "n_series"), "dataset_name", "left")
         .join(stored.select("table_name").distinct().withColumn("table_taken", F.lit(True)),
               "table_name", "left"))
    m = F.coalesce(F.col("n_series"), F.lit(0))
    k_bad = (F.when(F.col("k").isNull(), F.lit(True))
             .otherwise((F.col("k") < 1) | (F.col("k") >= m)))
    rule = (F.when(~F.col("is_object"), 0)
            .when(F.col("dataset_name").isNull(), 1)
            .when(m == 0, 2)
            .when(~F.col("k_is_int"), 3)
            .when(k_bad, 4)
            .when(~F.col("table_is_str"), 5)
            .when(~F.col("table_name").rlike(TABLE_NAME_REGEX), 6)
            .when(F.coalesce(F.col("table_taken"), F.lit(False)), 7)
            .when(F.col("chunk_present") & ~F.col("chunk_ok"), 8)
            .when(~F.col("pattern_ok"), 10))
    return j.withColumn("table_taken", F.coalesce(F.col("table_taken"), F.lit(False))) \
        .withColumn("rule", rule)


def error_of(rule: Column) -> Column:
    """Error class name of a rule number."""
    expr = F.lit(None).cast("string")
    for r, name in sorted(RULE_ERRORS.items(), reverse=True):
        expr = F.when(rule == r, F.lit(name)).otherwise(expr)
    return expr
