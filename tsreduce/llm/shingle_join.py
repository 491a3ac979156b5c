"""Group near-duplicate documents by an exact Jaccard join of their word shingles.

Shingles are ordered by a hash.  Two similar sets share at least m of their
first shingles, if each of these prefixes is m - 1 longer than the shortest
one that guarantees a single match.  A document starts with m = 1.  For every
common shingle in its prefix, which would bring many candidates, it takes one
more shingle and asks for one more match; then at least one match is on a rare
shingle, and the common ones need not be joined on.  Only documents made of
common text throughout, such as those in a large group of near copies, are
also joined on common shingles.

A 1024-bit parity sketch of each set rules out most pairs without losing any:
sketches never differ in more bits than the sets differ in shingles.  What is
left is compared in full.  A first pass over a few shingles of each document
proposes a spanning forest, not all pairs.  A second pass takes all shingles
that documents of different components share.  It doesn't write out the pairs
that may link, only a forest that joins them up, and then brings the documents
of each tree together: once with sketches that grow with the sets, which part
long documents that the short sketches took for similar, and then with their
full sets.  There every pair from different components is tried: first by the
matches in their prefixes, then in full.
Only links that join two components leave the task, so no more rows are
written than there are documents, and no link is missed.

Documents that share a very common shingle are dealt out to lists of bounded
length.  The first pass deals them out twice, independently, so that the groups
found in one deal are joined up by the other.  The second pass brings each two
documents of different components together in some list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsreduce.llm.components import components
from tsreduce.llm.text_batches import map_texts, sealed
from tsreduce.llm.words import mix, word_codes
from tsreduce.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small, materialize

SHINGLE_WORDS = 3
PERCENT = 90
SKETCH_BITS = 1024
#: Bits of the sketches that the second pass sends with every shared shingle.
NARROW_BITS = 512
#: Shingles a prefix may be extended by, and how many documents make a shingle common.
MOST_EXTRA = 16
COMMON = 50
#: Shingles of each prefix that the first pass looks at.
FIRST_SHINGLES = 4
#: Lists up to this length propose all their pairs at once.
SHORT_LIST = 8
#: Documents of one list that a task compares, about; longer lists are split.
LIST_ROWS = 1 << 17
#: Shingles that a task compares, about: as full sets, and as sketches that grow with the sets.
LIST_SHINGLES = 1 << 22
LIST_SKETCHED = 1 << 27
#: Sets compared with one other at a time.
SETS_AT_ONCE = 128


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct codes of all runs of ``size`` words, or of the whole sequence if shorter."""
    size = min(size, len(words))
    if not size:
        return words
    code = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        code = mix(code * np.uint64(3) + words[k:len(words) - size + 1 + k])
    return np.unique(code)


def shortest_prefix(n, percent: int):
    """Shingles of a set of ``n`` that hold at least one of any similar set."""
    return n - (n * percent + 99) // 100 + 1


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    codes, bounds = word_codes(texts)
    return [shingles(codes[a:b], size) for a, b in zip(bounds[:-1], bounds[1:])]


def _describe(texts: pa.Array, size: int, percent: int) -> dict:
    """Size, identity, prefix and parity sketches of each text's shingle set.

    ``wide`` grows with the set; it is null where it would equal ``sketch``.
    """
    sets = _sets(texts, size)
    n = np.array([len(s) for s in sets], dtype=np.int64)
    codes = np.concatenate([*sets, np.empty(0, np.uint64)])
    wide = []
    for one in sets:
        bits = max(SKETCH_BITS, 1 << len(one).bit_length())
        odd = np.bincount((one & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        wide.append(np.packbits(odd.astype(np.uint8)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes), dtype=np.uint64)])
    ends = np.cumsum(n)
    node = mix(sums[ends] - sums[ends - n] + mix(n.astype(np.uint64)))
    heads = [s[:shortest_prefix(len(s), percent) + MOST_EXTRA].view(np.int64) for s in sets]
    return {"n_shingles": n, "node": node.view(np.int64), "prefix": heads,
            "sketch": [_folded(w, SKETCH_BITS // 8).tobytes() for w in wide],
            "narrow": [_folded(w, NARROW_BITS // 8).tobytes() for w in wide],
            "wide": [w.tobytes() if len(w) > SKETCH_BITS // 8 else None for w in wide]}


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """A parity sketch narrowed to ``size`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _may_link(n: np.ndarray, sketch: np.ndarray, i, j, percent: int) -> np.ndarray:
    """False where sizes or sketches of rows i and j prove that the sets are not similar."""
    total = n[i] + n[j]
    apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=-1, dtype=np.int64)
    return np.maximum(np.abs(n[i] - n[j]), apart) * (100 + percent) <= (100 - percent) * total


def _between_roots(root: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row but those of the largest component, and the rows of other components that it has yet to meet."""
    _, own, sizes = np.unique(root, return_inverse=True, return_counts=True)
    order = np.lexsort((own, sizes[own]))  # the largest component comes last and has nothing left to meet
    last = np.append(np.flatnonzero(np.diff(own[order])) + 1, len(root))
    ends = np.repeat(last, np.diff(last, prepend=0))
    for i, end in zip(order[:last[-2] if len(last) > 1 else 0], ends):
        yield i, order[end:]


def _tree_edges(root: np.ndarray, may_link: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple]:
    """Pairs of rows that join up all those of different roots that may link, and nothing else."""
    tree = np.arange(len(root))
    for i, j in _between_roots(root):
        j = j[may_link(i, j)]
        trees, at = np.unique(tree[j], return_index=True)
        new = trees != tree[i]
        if new.any():
            yield np.full(new.sum(), i), j[at[new]]
            tree[np.isin(tree, trees)] = tree[i]


def _propose(n: np.ndarray, sketch: np.ndarray, root: np.ndarray, forest: bool,
             percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one list that may link, as a spanning forest.

    With ``forest`` rows of the same root may be paired; otherwise see ``_tree_edges``.
    """
    if not forest:
        yield from _tree_edges(root, lambda i, j: _may_link(n, sketch, i, j, percent))
        return
    rest = np.arange(len(n))
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        i = queue.pop()
        near = _may_link(n, sketch, i, rest, percent)
        yield np.full(near.sum(), i), rest[near]
        queue += rest[near].tolist()
        rest = rest[~near]


def _split_lists(postings: DataFrame, forest: bool, weight: Column | None = None,
                 limit: int | None = None) -> tuple[DataFrame, bool]:
    """``postings`` with long lists split under new tokens, and whether there were any.

    A list is long if its rows weigh more than ``limit``, by default one each and ``LIST_ROWS``.
    """
    size = F.sum(F.lit(1) if weight is None else weight).alias("n")
    limit = limit or LIST_ROWS
    key = lambda kind, x, y: F.xxhash64("token", F.lit(kind), x.cast("long"), y.cast("long"))
    part = lambda salt, parts: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(parts))
    each = lambda parts, name: F.transform(F.sequence(F.lit(1).cast("long"), F.col(parts)), name)
    if forest:
        long = (postings.groupBy("token").agg(size).where(F.col("n") > limit)
                .select("token", F.ceil(F.col("n") / limit).alias("parts")))
        lists = F.array(*(key(deal, part(deal, "parts"), F.lit(0)) for deal in (1, 2)))
    else:
        # Documents of the largest component need not meet each other, only all others.
        long = (postings.groupBy("token", "root").agg(size)
                .groupBy("token").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("root", "n").alias("main"))
                .where(F.col("n") > limit)
                .select("token", "main", F.ceil(F.col("most") / limit).alias("mains"),
                        F.greatest(F.ceil((F.col("n") - F.col("most")) / limit), F.lit(1)).alias("others")))
        own = part(1, "others")
        lists = F.when(F.col("root") == F.col("main"), each("others", lambda y: key(1, part(1, "mains"), y - 1))).otherwise(
            F.concat(each("mains", lambda x: key(1, x - 1, own)),
                     F.array_except(each("others", lambda y: key(2, F.least(own, y - 1), F.greatest(own, y - 1))),
                                    F.array(key(2, own, own)))))
    long = materialize(long)
    if long.isEmpty():
        return postings, False
    return (postings.join(F.broadcast(long), "token", "left")
            .withColumn("lists", F.when(F.col(long.columns[-1]).isNull(), F.array("token")).otherwise(lists))
            .withColumn("token", F.explode("lists")).select(*postings.columns)), True


def _candidates(postings: DataFrame, forest: bool, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of nodes that share a shingle in ``postings`` and may link."""
    def flush(token, node, n, sketch, root) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        sizes = np.diff(np.append(starts, len(token)))
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        short = np.repeat(sizes <= SHORT_LIST, sizes)
        for gap in range(1, min(SHORT_LIST, len(token))):  # all pairs of the short lists, by distance
            i = np.flatnonzero(short[gap:] & (token[:-gap] == token[gap:]))
            i = i[root[i] != root[i + gap]]
            i = i[_may_link(n, sketch, i, i + gap, percent)]
            left.append(node[i])
            right.append(node[i + gap])
        for s, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
            own = slice(s, s + size)
            for i, j in _propose(n[own], sketch[own], root[own], forest, percent):
                left.append(node[own][i])
                right.append(node[own][j])
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def out(parts: list[tuple]) -> pa.RecordBatch:
            a, b = flush(*(np.concatenate(c) for c in zip(*parts)))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            raw = b"".join(batch.column("sketch").to_pylist())
            part = tuple(batch.column(c).to_numpy() for c in ("token", "node", "n_shingles"))
            part += (np.frombuffer(raw, np.uint64).reshape(batch.num_rows, -1),
                     batch.column("root").to_numpy())
            # The last list may go on in the next batch.
            cut = int(np.searchsorted(part[0], part[0][-1]))
            if cut:
                yield out([*held, tuple(c[:cut] for c in part)])
                held = []
            held.append(tuple(c[cut:] for c in part))
        if held:
            yield out(held)

    return (postings.select("token", "node", "n_shingles", "sketch", "root")
            .repartition("token").sortWithinPartitions("token", "node")
            .mapInArrow(run, "a long, b long").distinct())


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that their wide sketches don't rule out; these tell long sets apart too."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("wide").alias(f"{c}_wide"),
                                  F.col("n_shingles").alias(f"{c}_n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            apart = np.zeros(len(batch), dtype=np.int64)
            for i, (x, y) in enumerate(zip(batch.column("a_wide"), batch.column("b_wide"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y))
                size = min(len(x), len(y))
                apart[i] = np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum(dtype=np.int64)
            keep = apart * (100 + percent) <= (100 - percent) * total
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "a_wide", "b_wide", "a_n", "b_n").mapInArrow(run, "a long, b long"))


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose shingle sets are similar, from the full sets."""
    pairs = materialize(pairs)
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = materialize(nodes.join(ends, "node", "left_semi").select("node", "text_key", "matches"))
    found = (texts.select("text", "text_key").join(broadcast_if_small(wanted, wanted.count() * 24), "text_key")
             .dropDuplicates(["node"]))
    full = map_texts(found, "text", ["node", "matches"], "shingles binary",
                     lambda: lambda t: {"shingles": [s.tobytes() for s in _sets(t, size)]})
    full = materialize(full)
    side = lambda c: full.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set"),
                                 F.col("matches").alias(f"{c}_matches"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def similar(x: np.ndarray, y: np.ndarray, matches: int) -> bool:
            head = [s[:shortest_prefix(len(s), percent) + matches - 1] for s in (x, y)]
            if len(np.intersect1d(*head, assume_unique=True)) < matches:
                return False
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                            min(p.as_py(), q.as_py()))
                    for x, y, p, q in zip(*(batch.column(c) for c in ("a_set", "b_set", "a_matches", "b_matches")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "a_set", "b_set", "a_matches", "b_matches").mapInArrow(run, "a long, b long"))


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many shingles of ``one`` each of the ``others`` has; none of them is empty."""
    flat = np.concatenate(others)
    hit = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    starts = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat(hit, starts, dtype=np.int64)


def _joining_links(sets: list[np.ndarray], matches: np.ndarray, sketch: np.ndarray, root: np.ndarray,
                   percent: int) -> Iterator[tuple[int, int]]:
    """Links between the sets that join different components, until none is left to find."""
    n = np.array([len(s) for s in sets])
    heads = [s[:shortest_prefix(len(s), percent) + m - 1] for s, m in zip(sets, matches)]
    group = root.copy()
    for i, rest in _between_roots(root):
        rest = rest[group[rest] != group[i]]
        rest = rest[_may_link(n, sketch, i, rest, percent)]
        while len(rest):
            j, rest = rest[:SETS_AT_ONCE], rest[SETS_AT_ONCE:]
            j = j[_shared(heads[i], [heads[k] for k in j]) >= np.minimum(matches[i], matches[j])]
            if len(j):
                both = _shared(sets[i], [sets[k] for k in j])
                j = j[100 * both >= percent * (n[i] + n[j] - both)]
            for k in j:
                if group[k] != group[i]:
                    yield i, k
                    group[group == group[k]] = group[i]
            rest = rest[group[rest] != group[i]]


def _wide_check(n: np.ndarray, wide: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """``_may_link`` for sketches of different widths, each narrowed to that of the shorter one."""
    width = np.array([len(w) for w in wide])
    place = np.zeros(len(n), dtype=np.int64)
    folded = {}
    for w in np.unique(width):
        # Sets that may link differ less than twofold in size, so their widths are at most one step apart.
        rows = np.flatnonzero((width == w) | (width == 2 * w))
        own = np.vstack([_folded(np.frombuffer(wide[r], np.uint8), w).view(np.uint64) for r in rows])
        place[rows] = np.arange(len(rows))
        folded[w] = place.copy(), own

    def check(i: int, j: np.ndarray) -> np.ndarray:
        total = n[i] + n[j]
        keep = np.abs(n[i] - n[j]) * (100 + percent) <= (100 - percent) * total
        common = np.minimum(width[i], width[j])
        for w in np.unique(common[keep]):
            at, own = folded[w]
            near = np.flatnonzero(keep & (common == w) & (np.maximum(width[i], width[j]) <= 2 * w))
            apart = np.bitwise_count(own[at[i]] ^ own[at[j[near]]]).sum(axis=-1, dtype=np.int64)
            keep[near] = apart * (100 + percent) <= (100 - percent) * total[near]
        return keep

    return check


def _in_lists(rows: DataFrame, columns: list[str], work: Callable[..., list[tuple[int, int]]]) -> DataFrame:
    """Pairs (a, b) of nodes that ``work`` picks, as row numbers, from the ``columns`` of each list of ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, node, held = None, [], [[] for _ in columns]

        def pairs() -> pa.RecordBatch:
            found = [(node[i], node[j]) for i, j in work(*held)] if len(node) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in (0, 1)], names=["a", "b"])

        for batch in batches:
            for own, number, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if own != token:
                    yield pairs()
                    token, node, held = own, [], [[] for _ in columns]
                node.append(number)
                for column, value in zip(held, values):
                    column.append(value)
        yield pairs()

    return (rows.select("token", "node", *columns).repartition("token").sortWithinPartitions("token", "node")
            .mapInArrow(run, "a long, b long"))


def _listed(edges: DataFrame, roots: DataFrame, nodes: DataFrame, limit: int) -> DataFrame:
    """(node, root, lists): the lists in which the nodes that ``edges`` join up meet those of other components."""
    rows = (components(edges).withColumnRenamed("root", "token").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node")).join(nodes.select("node", "n_shingles", "sketch"), "node"))
    lists, _ = _split_lists(materialize(rows), False, F.col("n_shingles"), limit)
    return lists.groupBy("node", "root").agg(F.collect_set("token").alias("lists"))


def _links_in_trees(edges: DataFrame, roots: DataFrame, nodes: DataFrame, texts: DataFrame, size: int,
                    percent: int) -> DataFrame:
    """All links that matter between nodes that ``edges`` join up, from their full sets."""
    def sketched(root: list, n: list, wide: list) -> list[tuple[int, int]]:
        found = _tree_edges(np.array(root), _wide_check(np.array(n), wide, percent))
        return [pair for i, j in found for pair in zip(i, j)]

    def full(root: list, matches: list, sketch: list, shingles: list) -> list[tuple[int, int]]:
        sketches = np.frombuffer(b"".join(sketch), np.uint64).reshape(len(root), -1)
        return list(_joining_links([np.frombuffer(s, np.uint64) for s in shingles], np.array(matches), sketches,
                                   np.array(root), percent))

    wide = _listed(edges, roots, nodes, LIST_SKETCHED).join(nodes.select("node", "n_shingles", "wide"), "node")
    near = materialize(_in_lists(wide.withColumn("token", F.explode("lists")), ["root", "n_shingles", "wide"], sketched))
    wanted = materialize(_listed(near, roots, nodes, LIST_SHINGLES)
                         .join(nodes.select("node", "text_key", "matches", "sketch"), "node"))
    found = (texts.select("text", "text_key").join(broadcast_if_small(wanted, wanted.count() * 256), "text_key")
             .dropDuplicates(["node"]))
    sets = map_texts(found, "text", ["node", "root", "matches", "sketch", "lists"], "shingles binary",
                     lambda: lambda t: {"shingles": [s.tobytes() for s in _sets(t, size)]})
    return _in_lists(sets.withColumn("token", F.explode("lists")), ["root", "matches", "sketch", "shingles"], full)


def _postings(nodes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What each node is joined on, and how many matches each node asks for.

    A shingle can't match, and is left out, where no other node with a set of about
    the same size has it in its prefix.  If there is one, the next larger or smaller
    set of the shingle is one too.
    """
    by_size = Window.partitionBy("token").orderBy("n_shingles")
    everywhere = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.col("n_shingles")
    alike = lambda other: F.abs(n - other) * (100 + percent) <= (100 - percent) * (n + other)
    found = materialize(nodes.select("node", "n_shingles", F.posexplode("prefix").alias("at", "token"))
                        .withColumns({"nodes": F.count("*").over(everywhere),
                                      "smaller": F.lag("n_shingles").over(by_size),
                                      "larger": F.lead("n_shingles").over(by_size)})
                        .where(alike(F.col("smaller")) | alike(F.col("larger")))
                        .select("node", "n_shingles", "at", "token", (F.col("nodes") > COMMON).alias("common")))
    least = shortest_prefix_column(percent)
    # The k-th common shingle (from 0) matters while it lies in a prefix extended by k.
    choice = (found.where("common").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list("at")).alias("at"))
              .withColumn("inside", F.transform("at", lambda at, k: at < least + k))
              .withColumn("extra", F.when(F.array_position("inside", False) > 0,
                                          F.array_position("inside", False) - 1)
                          .otherwise(F.size("at")))
              # Too many: join on the common shingles of the shortest prefix as well.
              .withColumn("dense", (F.col("extra") > MOST_EXTRA) | (least + F.col("extra") > F.col("n_shingles")))
              .select("node", "dense", F.when(F.col("dense"), MOST_EXTRA)
                      .otherwise(F.col("extra")).cast("int").alias("extra")))
    choice = materialize(choice)
    used = (found.join(choice, "node", "left")
            .withColumn("extra", F.coalesce("extra", F.lit(0)))
            .where((~F.col("common") & (F.col("at") < least + F.col("extra")))
                   | (F.col("common") & F.col("dense") & (F.col("at") < least))))
    matches = choice.select("node", F.when(F.col("dense"), 1).otherwise(F.col("extra") + 1).alias("matches"))
    return used.select("token", "node", "at"), matches


def shortest_prefix_column(percent: int) -> Column:
    """``shortest_prefix`` as an expression over n_shingles."""
    n = F.col("n_shingles")
    return (n - F.floor((n * percent + 99) / 100) + 1).cast("long")


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """One row of ``sets`` for each node; only rows of repeated nodes are shuffled, unless these are very many."""
    columns = ["node", "n_shingles", "text_key", "prefix", "sketch", "narrow", "wide"]
    first = lambda rows: materialize(rows.groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("text_key").alias("text_key"),
        *[F.first(c).alias(c) for c in columns[3:]]))
    repeated = materialize(sets.groupBy("node").count().where("count > 1").select("node"))
    size = repeated.count() * 24
    if size > BROADCAST_LIMIT_BYTES:
        return first(sets)
    repeated = F.broadcast(repeated)
    return (sets.join(repeated, "node", "left_anti").select(*columns)
            .unionByName(first(sets.join(repeated, "node", "left_semi"))))


def _grouped(docs: DataFrame, shingle_words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """For each row of ``docs``: doc_id, row_key, n_shingles, and the root of its group (null: no words)."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        row_key(id_col, text_col).alias("row_key"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    fields = "n_shingles long, node long, prefix array<long>, sketch binary, narrow binary, wide binary"
    sets = materialize(map_texts(texts, "text", ["doc_id", "row_key", "text_key"], fields,
                                 lambda: lambda t: _describe(t, shingle_words, percent)))
    nodes = _distinct_sets(sets.where("n_shingles > 0"))
    used, matches = _postings(nodes, percent)
    nodes = (nodes.join(matches, "node", "left").withColumn("matches", F.coalesce("matches", F.lit(1)))
             .withColumn("wide", F.coalesce("wide", "sketch")))
    used = materialize(used)
    described = nodes.select("node", "n_shingles", "sketch")

    first = used.where(F.col("at") < FIRST_SHINGLES).join(described, "node").withColumn("root", F.col("node"))
    # One proposal for each node is enough here: it joins the node to the smallest one it may link to.
    # Where lists were split, a second one joins up the groups of both deals.
    first, split = _split_lists(first, True)
    chosen = F.array(F.min("a"), F.max("a")) if split else F.array(F.min("a"))
    forest = (_plausible(_candidates(first, True, percent), nodes, percent)
              .groupBy("b").agg(F.array_distinct(chosen).alias("a")).select(F.explode("a").alias("a"), "b"))
    links = materialize(_verified(forest, nodes, texts, shingle_words, percent))
    roots = materialize(components(links))
    rooted = materialize(used.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = (rooted.groupBy("token").agg(F.min("root").alias("least"), F.max("root").alias("most"))
             .where("least <> most").select("token"))
    # Sketches join last: the lists are measured and split without them.
    apart, _ = _split_lists(materialize(rooted.join(materialize(mixed), "token").select("token", "node", "root")), False)
    narrow = nodes.select("node", "n_shingles", F.col("narrow").alias("sketch"))
    edges = materialize(_candidates(apart.join(narrow, "node"), False, percent))
    if not edges.isEmpty():
        more = _links_in_trees(edges, roots, nodes, texts, shingle_words, percent)
        roots = materialize(components(materialize(links.unionByName(more))))
    return (sets.select("doc_id", "row_key", "n_shingles", "node").join(roots, "node", "left")
            .select("doc_id", "row_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root")))


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that rows share only if both their id and their text are equal."""
    return F.xxhash64(F.col(id_col), F.coalesce(text_col, F.lit("")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles and component_id.

    Texts link when at least ``percent`` percent of their distinct shingles are
    shared.  component_id is the smallest id that a row reaches over links, its
    own included.  Texts without words are alone.  Null ids never name a group:
    a row without an id gets the smallest id of its group, or null if there is none.
    """
    rows = materialize(_grouped(docs, shingle_words, percent, id_col, text_col))
    least = materialize(rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")))
    return rows.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates in ``docs``, the one with the smallest id.

    Rows keep their own columns.  Rows without an id stay only where their whole
    group has none.  Texts without words all stay.
    """
    rows = materialize(_grouped(docs, shingle_words, percent, id_col, text_col).where("root is not null"))
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"].alias("first"))
    marked = rows.join(materialize(first), "root")
    lost = materialize(marked.where("row_key <> first").select("row_key").distinct())
    repeated = materialize(marked.where("row_key = first").groupBy("row_key").count()
                           .where("count > 1").select("row_key"))
    inner, own = sealed(docs)
    id_in, text_in = (inner.columns[docs.columns.index(c)] for c in (id_col, text_col))
    keyed = inner.withColumn("row_key", row_key(id_in, text_in))
    small = lambda df: broadcast_if_small(df, df.count() * 16)
    kept = keyed.join(small(lost), "row_key", "left_anti")
    if repeated.isEmpty():
        return own(kept)
    once = kept.join(small(repeated), "row_key", "left_semi").dropDuplicates(["row_key"])
    return own(kept.join(small(repeated), "row_key", "left_anti").unionByName(once))
