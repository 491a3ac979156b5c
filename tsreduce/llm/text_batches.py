"""Run a NumPy function over the texts of a DataFrame, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text worked on at once; one longer text is still taken whole.
PIECE_BYTES = 1 << 21


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (from, to) of ``texts`` that hold about ``limit`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, stop
        start = stop


def map_texts(docs: DataFrame, text_col: str, keep: list[str], fields: str,
              work: Callable[[], Callable[[pa.Array], dict]], piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Columns ``keep`` of ``docs`` and, for each row, the ``fields`` that ``work`` makes of its text.

    ``work`` is called once in each task and returns a function of an Arrow
    string array without nulls (a null text is empty) to a dict of one array
    for each field.  Names in ``keep`` and ``fields`` must differ.
    """
    made = T.StructType.fromDDL(fields)
    if twice := set(made.names) & set(keep):
        raise ValueError(f"columns {sorted(twice)} would be written twice")
    schema = T.StructType([docs.schema[c] for c in keep] + made.fields)
    # Given outright: a batch in which a field is null throughout would get another type.
    types = {f.name: to_arrow_type(f.dataType) for f in made.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = work()
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            for start, stop in pieces(texts, piece_bytes):
                out = apply(texts.slice(start, stop - start))
                arrays = [c.slice(start, stop - start) for c in batch.columns[1:]]
                arrays += [pa.array(out[f.name], types[f.name]) for f in made.fields]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *made.names])

    source = docs.select(docs[text_col].alias("text of the row"), *[docs[c] for c in keep])
    return source.mapInArrow(run, schema)


def sealed(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with its columns renamed to c0, c1, ..., and a function that undoes it.

    Columns that an operator adds in between can't clash with those of the
    input, whatever their names; the returned function drops what was added.
    """
    names = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    return inner, lambda out: out.select(*inner.columns).toDF(*names)
