"""Assign documents to shards by descending a weighted hash tree.

Regions hold racks and racks hold shards.  At each level a document draws a
number for every child from a hash of its id and the child, scaled by the
child's weight, and enters the child with the smallest draw.  The chance of a
child is its share of the weight.  When a weight changes, draws of the other
children stay as they were, so documents only move into or out of the changed
subtree.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsreduce.llm.running_totals import with_running_total
from tsreduce.llm.text_batches import sealed


class Shard(NamedTuple):
    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, initial: int = 8, racks: int = 2, in_rack: int = 2) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of equal weight, laid out in regions and racks.

    The first ``initial`` shards fill racks of ``in_rack`` and regions of
    ``racks``.  Each later shard is a region of its own, so adding one changes
    no other subtree: all documents that move, move into the new shard.
    """
    out = []
    for n in range(shards):
        rack = n // in_rack
        out.append(Shard(rack // racks, rack, n) if n < initial else Shard(n, n, n))
    return out


def _draw(children: Column, key: Column) -> Column:
    """The child (a struct of id, weight and what is below) with the smallest draw."""
    def score(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["id"]), 11)
        return F.struct((-F.log((bits + 0.5) / F.lit(float(2**53))) / child["weight"]).alias("draw"),
                        child.alias("child"))
    return F.array_min(F.transform(children, score))["child"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that ``key`` (a long) falls to."""
    def node(label: str, weight: float, *below: Column) -> Column:
        # Text labels keep the draws of a region apart from those of its racks and shards.
        return F.struct(F.lit(label).alias("id"), F.lit(weight).alias("weight"), *below)

    def level(items: list[Shard], depth: int) -> Column:
        """The nodes at ``depth`` (0: regions) that hold ``items``, with all below them."""
        if depth == 2:
            return F.array(*[node(f"shard {s.number}", s.weight, F.lit(s.number).alias("number"))
                             for s in items])
        nodes = []
        for i in dict.fromkeys(s[depth] for s in items):
            inside = [s for s in items if s[depth] == i]
            nodes.append(node(f"{('region', 'rack')[depth]} {i}", sum(s.weight for s in inside),
                              level(inside, depth + 1).alias("below")))
        return F.array(*nodes)

    region = _draw(level([s for s in tree if s.weight > 0], 0), key)
    rack = _draw(region["below"], key)
    return _draw(rack["below"], key)["number"]


def place_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    tree: list[Shard] | None = None) -> DataFrame:
    """``docs`` with the shard of each row and its place there.

    Adds size (UTF-8 bytes of the text plus 1), text_crc32, law ("key": id and
    shard count decide), shard, slot (0, 1, ... without gaps in each shard) and
    grown_shard (the shard if there were one more).  Columns of ``docs`` with one
    of these names give way.  A null text counts as empty.  Rows without an id
    are spread by their text.  Rows with the same id go to the same shard.
    """
    inner, _ = sealed(docs)
    id_in, text_in = (inner.columns[docs.columns.index(c)] for c in (id_col, text_col))
    text = F.coalesce(F.col(text_in), F.lit(""))
    rows = (inner.withColumn("size", (F.octet_length(text) + 1).cast("long"))
            .withColumn("text_crc32", F.crc32(text.cast("binary")))
            .withColumn("law", F.lit("key"))
            .withColumn("key", F.xxhash64(F.col(id_in), F.when(F.col(id_in).isNull(), text)))
            .withColumn("shard", shard_of(F.col("key"), tree or even_tree(shards)))
            .withColumn("grown_shard", F.lit(None).cast("int") if tree
                        else shard_of(F.col("key"), even_tree(shards + 1)))
            .withColumn("slot_key", F.xxhash64(F.lit("slot"), "key"))
            .withColumn("one", F.lit(1).cast("long")))
    placed = (with_running_total(rows, ["shard"], "slot_key", [id_in, "text_crc32", "size"], "one")
              .withColumnRenamed("before", "slot"))
    added = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return placed.select(*[F.col(i).alias(name) for i, name in zip(inner.columns, docs.columns)
                           if name not in added], *added)


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  tree: list[Shard] | None = None) -> DataFrame:
    """What ``place_documents`` adds to ``docs``, with doc_id and without the other columns."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return place_documents(rows, shards, tree=tree).drop("text")
