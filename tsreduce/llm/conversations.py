"""Find what is wrong with the turns of conversations and repair them with the fewest edits.

Turns are first reduced to one letter each, without their text, and the
letters of a conversation are put together in two steps: in every range of the
sorted turns, then over the ranges.  So a conversation of any length costs its
last task one byte a turn.  The repaired text is made by streaming the sorted
turns of a conversation past its list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsreduce.llm.repair import MUST_GO, cheapest_edits
from tsreduce.operators.joins import materialize

SPACES = " \t\n\x0b\x0c\r"
KNOWN = ["s", "u", "a"]
#: A turn's letter says who speaks (system, user, assistant, other) and what is wrong with it.
FAULTS = ["fine", "truncated", "blank", "duplicate"]
LETTERS = "suaoSUAObcdefghi"
LEGAL = [4 * KNOWN.index(a) + KNOWN.index(b) for a, b in ("su", "ua", "au")]
COUNTS = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns under names of our own, with a digest that only equal turns of a conversation share."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        role.alias("role"), text.alias("text"))
    told = F.concat_ws(":", F.col("conv_id").cast("string"), F.length("role").cast("string"), "role", "text")
    return rows.withColumn("same", F.unhex(F.sha2(told, 256)))


def _order() -> list[Column]:
    """The order of a conversation's turns; equal turns may change places."""
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("same")]


def _letters(rows: DataFrame) -> DataFrame:
    """(conv_id, letters): one letter for each turn, in order."""
    kept = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    who = F.coalesce(*[F.when(initial == c, F.lit(i)) for i, c in enumerate(KNOWN)], F.lit(len(KNOWN)))
    fault = (F.when(kept == "", F.lit("blank"))
             .when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), F.lit("truncated")).otherwise(F.lit("fine")))
    # The last key spreads equal turns over tasks, however many there are.
    turns = (rows.select("conv_id", "turn", "role", "same", who.alias("who"), fault.alias("fault"))
             .sort(*_order(), F.xxhash64(F.monotonically_increasing_id()))
             .select("conv_id", "same", "who", "fault", F.spark_partition_id().alias("part"),
                     F.monotonically_increasing_id().alias("row")))
    turns = materialize(turns)  # written once: the row numbers must stay the same
    repeated = turns.groupBy("same").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = F.when((F.col("fault") != "blank") & (F.col("row") > F.col("first")), F.lit("duplicate")).otherwise(F.col("fault"))
    number = F.col("who") + 4 * (F.array_position(F.array(*map(F.lit, FAULTS)), fault) - 1)
    letter = F.substring(F.lit(LETTERS), (number + 1).cast("int"), F.lit(1))
    parts = (turns.join(repeated, "same", "left")
             .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("row", letter.alias("letter")))).alias("t"))
             .select("conv_id", "part", F.array_join("t.letter", "").alias("letters")))
    return (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "letters"))).alias("p"))
            .select("conv_id", F.array_join("p.letters", "").alias("letters")))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults in the letters of each conversation and find its edits."""
    number = np.zeros(128, dtype=np.int8)
    number[np.frombuffer(LETTERS.encode(), dtype=np.uint8)] = np.arange(16)
    to_go = str.maketrans(dict.fromkeys(LETTERS[8:], MUST_GO))
    names = [f.split()[0] for f in COUNTS.split(", ")]
    for batch in batches:
        out: dict[str, list] = {name: [] for name in names}
        for letters in batch.column(1).to_pylist():
            codes = number[np.frombuffer(letters.encode(), dtype=np.uint8)]
            faults = np.bincount(codes >> 2, minlength=4)
            who = codes & 3
            for name in FAULTS[1:]:
                out[name].append(int(faults[FAULTS.index(name)]))
            out["illegal"].append(int((~np.isin(4 * who[:-1] + who[1:], LEGAL)).sum()))
            cost, audit = cheapest_edits(letters.translate(to_go))
            out["cost"].append(cost)
            out["audit"].append(audit)
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(out[n], pa.string() if n == "audit" else pa.int64())
                                                             for n in names]], names=["conv_id", *names])


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns``.

    Returns one row for each conv_id: gaps (turn numbers missing between the
    first and the last), the number of turns whose first fault is that they
    are blank, duplicate (role and text occurred before) or truncated (no full
    stop, exclamation or question mark at the end), illegal (neighbouring turns
    whose roles can't follow each other), and the cost and letters (audit) of
    the edits, as described in ``repair``.

    Turns are taken by number, nulls first, then by role.  A null role or text
    counts as empty; turns without a conversation id form one conversation.
    ``conversations`` may name (in ``id_col``) further ones that have no turn
    left: they get zeros and an empty audit.  Other columns are ignored.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    letters = _letters(rows)
    found = letters.mapInArrow(_judge, T.StructType([letters.schema["conv_id"], *T.StructType.fromDDL(COUNTS)]))
    numbers = rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    # Rows of one conversation meet by grouping, which takes a null id for an id too.
    both = found.unionByName(numbers, allowMissingColumns=True)
    if conversations is not None:
        both = both.unionByName(conversations.select(F.col(id_col).alias("conv_id")).distinct(), allowMissingColumns=True)
    none = {"audit": F.lit("")}
    columns = ["gaps", *[f.split()[0] for f in COUNTS.split(", ")]]
    return both.groupBy("conv_id").agg(*[F.coalesce(F.max(c), none.get(c, F.lit(0).cast("long"))).alias(c) for c in columns])


def apply_repairs(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of each conversation after the edits in ``plans``: conv_id, position, role, text.

    ``plans`` come from ``plan_repairs`` over the same turns.  All turns of a
    conversation lie in one partition, in order.  They pass through their task
    one by one; sorting them may use its disk, but not its memory.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col).withColumn("edits", F.lit(None).cast("string"))
    edits = plans.select("conv_id", F.col("audit").alias("edits"))
    key = _order()
    mixed = (rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
             .sortWithinPartitions(key[0], F.col("edits").isNull(), *key[1:])
             .select("conv_id", "edits", "role", "text"))
    schema = T.StructType([mixed.schema["conv_id"], *T.StructType.fromDDL("position long, role string, text string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, position, last = None, "", 0, 0, ""
        for batch in batches:
            out: list[tuple] = []

            def put(role: str | None, text: str) -> None:
                nonlocal position, last
                role = role or ("assistant" if last == "u" else "user")
                out.append((conv, position, role, text))
                position, last = position + 1, role[0]

            def insert() -> None:
                nonlocal at
                while edits[at:at + 1] == "I":
                    put(None, "")
                    at += 1

            for conv_id, plan, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if plan is not None:
                    conv, edits, at, position, last = conv_id, plan, 0, 0, ""
                else:
                    if edits[at] != "D":
                        put(role if edits[at] == "K" else None, text)
                    at += 1
                insert()
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa_type) for i, pa_type in enumerate(
                [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()])], names=schema.names)

    return mixed.mapInArrow(run, schema)


def transcript_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256): hash of each conversation's turns as lines of role:text.

    ``repaired`` comes from ``apply_repairs``.  Conversations without turns have no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if position == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _hashes(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if state:
            yield _hashes([(conv, state.hexdigest())], kind)

    return repaired.mapInArrow(run, T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())]))


def _hashes(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                      names=["conv_id", "sha256"])
