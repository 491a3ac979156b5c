import hashlib
import random
import re

from tsreduce.llm import decontaminate
from tsreduce.llm.decontaminate import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, size):
    words, hit, found = split(text), set(), set()
    for i, item in items:
        w = split(item)
        n = min(size, len(w))
        windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k:k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add("" if i is None else str(i))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def tables(spark, letters, seed):
    rng = random.Random(seed)
    make = lambda n: rng.choice([" ", "-", ". "]).join(rng.choice(letters) for _ in range(n))
    items = [(i, make(rng.choice([1, 2, 3, 5, 12, 20]))) for i in range(12)]
    items += [(2, items[1][1]), (30, items[4][1]), (31, None), (None, make(6)), (32, "...")]
    docs = [(i, make(rng.randrange(1, 60))) for i in range(60)]
    docs += [(100 + i, f"{make(9)} {(t or '').upper()} {make(7)}") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (None, items[3][1]), (202, f"{items[5][1]} " * 500)]
    return docs, items


def test_matches_brute_force(spark):
    for letters, size in (("aB", 4), ("abcdeF", 3), (["one", "Two", "dré", "日本", "5"], 10)):
        docs, items = tables(spark, letters, size)
        d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, n_hit int").repartition(3)
        b = spark.createDataFrame(items, "item_id long, text string")
        found = [tuple(r) for r in find_contamination(d, b, size).collect()]
        expected = [(i, *brute(t, items, size)) for i, t in docs]
        assert sorted(map(str, found)) == sorted(map(str, expected))
        clean = drop_contaminated(d, b, size)
        assert clean.columns == d.columns
        assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(e[0]) for e in expected if not e[-1])


def test_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    docs, items = tables(spark, ["one", "Two", "dré", "5"], 4)
    monkeypatch.setattr(decontaminate, "MOST_BENCHMARK_BYTES", sum(len((t or "").encode()) for _, t in items) // 2)
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = [(i, *brute(t, items, 4)) for i, t in docs]
    assert sorted(str(tuple(r)) for r in find_contamination(d, b, 4).collect()) == sorted(map(str, expected))
    clean = drop_contaminated(d, b, 4)
    assert clean.columns == d.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(e[0]) for e in expected if not e[-1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in find_contamination(docs, none).collect()] == [False]
    assert find_contamination(docs.limit(0), none).collect() == []
