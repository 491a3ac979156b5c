"""Column expressions shared by the operators.  All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PC_PLACEHOLDER = "{pc_id}"
DEFAULT_PATTERN = "PC{pc_id}"
# Names of the grid metadata keys and the columns they map to.
GRID_KEYS = ("start_date", "end_date", "ref_period", "nb_points")
GRID_COLUMNS = ("start_ms", "end_ms", "period_ms", "n_points")
# Characters allowed in a result table name.
TABLE_NAME_REGEX = r"\A[A-Za-z0-9_-]+\z"


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return (c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def bad_value_reason(c: Column) -> Column:
    """'null', 'non_finite' or null for a finite value."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(~is_finite(c), F.lit("non_finite")))


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_int_text(c: Column) -> Column:
    """Read trimmed text as a decimal number truncated toward zero; null if it does not parse."""
    # A cast to decimal rounds, so decimals beyond its 18 are cut off before.
    cut = F.regexp_replace(trim_ws(c), r"(\.\d{18})\d+", "$1")
    return cut.try_cast("decimal(38,18)").try_cast("bigint")


def pc_name(pattern: Column, pc_id: Column) -> Column:
    """Output name for one component: every '{pc_id}' replaced, else '_PC<n>' appended."""
    pid = pc_id.cast("string")
    return (F.when(F.instr(pattern, PC_PLACEHOLDER) > 0,
                   F.replace(pattern, F.lit(PC_PLACEHOLDER), pid))
            .otherwise(F.concat(pattern, F.lit("_PC"), pid)))


def pc_label(pc_id: Column) -> Column:
    """Variance-table row label: 'PC_' followed by the component number."""
    return F.concat(F.lit("PC_"), pc_id.cast("string"))
