"""Mix sources to target weights.

Every document gets a hash-random key.  Within a source, documents are taken
in key order until the source's budget of words is used up, going round again
where the budget exceeds the source.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsreduce.llm.running_totals import with_running_total
from tsreduce.llm.text_batches import sealed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: (no_source, source_key, source_size, target).

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` of all words by them.  No target exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight.  Sources sorted by how
    early they reach that bound show in one pass which ones do.  There is one
    row for each source, so the windows here see little.
    """
    order = Window.orderBy("no_source", "source_key")
    ranked = sizes.withColumn("rank", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod("rank", F.lit(len(weights))) + 1).cast("int"))
    every = Window.partitionBy()
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), "rank")
    earlier = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("budget") - F.coalesce(F.sum("bound").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    found = (ranked.withColumn("weight", weight)
             .withColumn("bound", F.col("source_size") * F.lit(float(most_epochs)))
             .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
             .withColumn("level", level)
             .withColumn("full", F.col("bound") <= F.col("level") * F.col("weight"))
             .withColumn("open_level", F.min(F.when(~F.col("full"), F.struct(
                 F.col("bound") / F.col("weight"), "rank", "level"))).over(every)["level"]))
    return found.select("no_source", "source_key", "source_size",
                        F.when(F.col("full"), F.col("bound"))
                        .otherwise(F.col("open_level") * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
             most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken (size times copies).

    A document is taken whole: the last one of a round is taken if more than
    half of it lies within the budget, so a source misses its target by half a
    document at most.  A null text has size 0.  A row without an id is ordered
    by its text.  Rows repeated in ``docs`` count as documents of their own.
    The names of the columns added must be free.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col),
                     F.when(F.col(id_col).isNull(), F.col(text_col)))
    rows = (docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0))
                            .cast("long"))
            .withColumn("mix_key", key)
            .withColumn("no_source", F.col(source_col).isNull())
            .withColumn("source_key", F.coalesce(F.col(source_col), F.lit(""))))
    group = ["no_source", "source_key"]
    targets = source_targets(rows.groupBy(*group).agg(F.sum("size").alias("source_size")),
                             weights, share, most_epochs)
    summed = with_running_total(rows, group, "mix_key", [id_col, "size"], "size")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
                    ).otherwise(F.lit(1))
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    return (summed.join(targets, group).withColumn("rounds", rounds)
            .withColumn("copies", (F.col("rounds") + F.when(
                F.col("before") + F.col("size") / 2 < rest, 1).otherwise(0)).cast("int"))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .drop("mix_key", "rounds", "before", "group_total", *group))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", **how) -> DataFrame:
    """The mix that ``plan_mix`` plans: rows of ``docs``, some left out and some repeated."""
    inner, own = sealed(docs)
    names = [inner.columns[docs.columns.index(c)] for c in (id_col, text_col, source_col)]
    planned = plan_mix(inner, *names, **how).where("copies > 0")
    return own(planned.withColumn("round", F.explode(F.sequence(F.lit(1), "copies"))))
