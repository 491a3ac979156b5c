"""Remove lines that nearly repeat an earlier line, with built-in DataFrame functions only.

An exact set-similarity join over the distinct words of lines.  Words are
ordered from rare to frequent, and only a short prefix of each line is joined:
similar lines must share a word there.  Lengths and the places of the shared
word rule out most pairs; what is left is compared in full.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsreduce.llm.text_batches import sealed
from tsreduce.operators.joins import broadcast_if_small, materialize

PERCENT = 80
#: Word frequencies are summed in this many hashed cells, which bounds what is sent to tasks.
CELLS = 1 << 16
SPACE = r"[\x20\x09-\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """(key, id, at, line) for each line of ``docs``."""
    return docs.select("key", "id", F.posexplode(F.split("text", "\n")).alias("at", "line"))


def _word_hashes(text: str) -> Column:
    """A 64-bit hash of each word of a column, repeats included."""
    return F.transform(F.array_remove(F.split(text, SPACE), ""), lambda w: F.xxhash64(w))


def _cell(word: Column) -> Column:
    return F.pmod(word, F.lit(CELLS)).cast("int")


def _rarity(docs: DataFrame) -> Column:
    """For each hashed cell of words, a level that grows with their frequency in all ``docs``."""
    found = (docs.select(F.explode(F.split("text", SPACE)).alias("w")).groupBy(_cell(F.xxhash64("w")).alias("cell"))
             .agg(F.floor(F.log2(F.count("*")) * 2).cast("long").alias("level")).collect())
    levels = [0] * CELLS
    for r in found:
        levels[r.cell] = r.level
    return F.from_json(F.lit(json.dumps(levels)), "array<long>")


def _ordered_words(levels: Column) -> Column:
    """The distinct words of ``line`` as numbers that sort from rare to frequent."""
    return F.sort_array(F.array_distinct(F.transform(
        _word_hashes("line"),
        lambda w: F.shiftleft(F.get(levels, _cell(w)), 56).bitwiseOR(F.shiftrightunsigned(w, 8)))))


def _parities() -> Column:
    """128 bits that say of how many of ``words`` each stands for, odd or even.

    The bits of two sets never differ in more places than the sets differ in words.
    """
    bit = lambda w, odd: F.call_function("shiftleft", odd, F.shiftrightunsigned(w, 1).bitwiseAND(F.lit(63)).cast("int"))
    half = lambda choose: F.aggregate("words", F.lit(0).cast("long"),
                                      lambda bits, w: bits.bitwiseXOR(bit(w, choose(w.bitwiseAND(F.lit(1))))))
    return F.struct(half(lambda odd: odd).alias("odd"), half(lambda odd: 1 - odd).alias("even"))


def _postings(sets: DataFrame) -> DataFrame:
    """(word, line_set) for each word in the prefix of each set; i is the place of the word."""
    return sets.select(F.posexplode("prefix").alias("i", "word"), "first", "n", "bits").select(
        "word", F.struct("first", "n", "i", "bits").alias("line_set"))


def _first_of_each_word(postings: DataFrame) -> DataFrame:
    """The earliest set of each word that several sets have in their prefix."""
    found = materialize(postings.groupBy("word").agg(F.min("line_set").alias("line_set"), F.count("*").alias("sets"))
                        .where("sets > 1").drop("sets"))
    return broadcast_if_small(found, found.count() * 80)


def _candidates(earlier: DataFrame, later: DataFrame, percent: int) -> DataFrame:
    """Rows (x, y, gap): set x comes before y, shares a word of its prefix and may be similar.

    The first word that two sets share stands before all others they share, so a
    pair may be similar only if enough words follow some shared one on both sides.
    Parity bits rule out most pairs whose other words differ.  The share of bits
    that differ is the gap: the smaller, the likelier a match.  Pairs can repeat.
    """
    a, b = earlier.withColumnRenamed("line_set", "a"), later.withColumnRenamed("line_set", "b")
    most = F.least(F.col("a.n") - F.col("a.i"), F.col("b.n") - F.col("b.i"))
    total = F.col("a.n") + F.col("b.n")
    apart = sum(F.bit_count(F.col(f"a.bits.{half}").bitwiseXOR(F.col(f"b.bits.{half}"))) for half in ("odd", "even"))
    name = lambda side: F.struct(f"{side}.first.key", f"{side}.first.at")
    return (a.alias("p").join(b.alias("q"), (F.col("p.word") == F.col("q.word"))
                              & (F.col("a.first") < F.col("b.first"))
                              & (most * (100 + percent) >= percent * total)
                              & (apart * (100 + percent) <= (100 - percent) * total))
            .select(name("a").alias("x"), name("b").alias("y"), (apart / total).alias("gap")))


def _similar(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The y of those ``pairs`` (x, y) whose lines share enough of their words."""
    pairs = materialize(pairs)
    ends = materialize(pairs.select(F.col("x").alias("line_set")).union(pairs.select("y")).distinct()
                       .select("line_set.*"))
    full = (_lines(docs).join(broadcast_if_small(ends, ends.count() * 32), ["key", "at"])
            .select(F.struct("key", "at").alias("line_set"), "line").dropDuplicates(["line_set"]))
    side = lambda c: full.select(F.col("line_set").alias(c), F.col("line").alias(f"{c}_line"))
    x, y = _word_hashes("x_line"), _word_hashes("y_line")
    enough = 100 * F.size(F.array_intersect(x, y)) >= percent * F.size(F.array_union(x, y))
    return (pairs.join(side("x"), "x").join(side("y"), "y")
            .groupBy("y").agg(F.max(enough).alias("similar")).where("similar").select("y"))


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, text without repeated lines, n_lines and n_removed.

    A line goes if an earlier one shares at least ``percent`` percent of their
    distinct words; earlier means in a document with a smaller id (null first) or
    further up in the same one.  Lines without words stay.  Rows that agree in id
    and text count as one document and are treated alike.  A null text stays null.
    """
    inner, _ = sealed(docs.select(id_col, text_col))
    rows = inner.select(F.col("c0").alias("id"), F.col("c1").alias("text"),
                        F.xxhash64("c0", F.coalesce("c1", F.lit(""))).alias("key"))
    words = _ordered_words(_rarity(rows))
    n = F.size("words")
    prefix = F.slice("words", 1, (n - F.ceil(n * percent / 100) + 1).cast("int"))
    place = F.struct("id", "key", "at")
    # Written before anything filters on it, so that the words of a line are made once.
    lines = materialize(_lines(rows).select("id", "key", "at", words.alias("words"))
                        .select("id", "key", "at", F.xxhash64("words").alias("line_set"), n.alias("n"),
                                prefix.alias("prefix"), _parities().alias("bits"))).where("n > 0")
    sets = materialize(lines.groupBy("line_set").agg(
        F.min(place).alias("first"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
        F.first("bits").alias("bits")))
    postings = _postings(sets)
    # One similar line is enough.  Each line is first compared with the likeliest of the earliest
    # lines of its words, which settles large groups of near-equal lines without forming their pairs.
    likely = _candidates(_first_of_each_word(postings), postings, percent)
    settled = materialize(_similar(likely.groupBy("y").agg(F.min_by("x", "gap").alias("x")), rows, percent))
    open_sets = sets.join(settled, F.struct("first.key", "first.at") == F.col("y"), "left_anti")
    others = _candidates(postings, _postings(open_sets), percent).select("x", "y").distinct()
    similar = settled.union(_similar(others, rows, percent)).select("y.key", "y.at")
    again = (lines.join(sets.select("line_set", "first"), "line_set")
             .where(F.col("first") < place).select("key", "at"))
    gone = materialize(similar.union(again).groupBy("key").agg(F.collect_set("at").alias("gone")))
    size = gone.agg(F.sum(F.size("gone") * 4 + 48)).first()[0] or 0
    none = F.array().cast("array<int>")
    cut = (rows.withColumn("parts", F.split("text", "\n")).join(broadcast_if_small(gone, size), "key", "left")
           .withColumn("gone", F.coalesce("gone", none))
           .withColumn("kept", F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")))
    return cut.select(F.col("id").alias("doc_id"),
                      F.when(F.col("text").isNotNull(), F.concat_ws("\n", F.transform("kept", lambda i: F.get("parts", i))))
                      .alias("text"),
                      F.greatest(F.size("parts"), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_removed"))
