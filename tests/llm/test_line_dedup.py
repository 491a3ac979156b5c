import random
import re

from tsreduce.llm.line_dedup import drop_repeated_lines


def brute(rows, percent=80):
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        kept = []
        for line in (text or "").split("\n"):
            words = {w for w in re.split(r"[\x20\x09-\x0D]+", line) if w}
            if not words or not any(100 * len(words & s) >= percent * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 8, 20]))] for _ in range(40)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
        return " ".join(words)
    rows = [(i, "\n".join(line() for _ in range(rng.randrange(6)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n a \n"), (None, "w1 w2 w3\nonly here"), (103, "z\n" * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_lines int").repartition(4)
    found = drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == brute(rows)
    assert len(found) == len(rows)
    assert all(r.n_lines - r.n_removed == len(r.text.split("\n")) for r in found if r.text)
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_one_document_of_very_many_equal_lines(spark):
    docs = spark.createDataFrame([(1, "\n".join(["the same words again"] * 100_000)), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [(1, "the same words again", 100_000, 99_999),
                                                                       (2, None, 0, 0)]
