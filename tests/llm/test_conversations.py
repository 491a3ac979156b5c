import hashlib
import heapq
import random
import re

from tsreduce.llm.conversations import apply_repairs, plan_repairs, transcript_hashes
from tsreduce.llm.repair import cheapest_edits

FIELDS = "conv_id long, turn long, role string, text string, audit int"
NAMES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def search(turns):
    """Cost, letters and roles of the cheapest edits, by trying them in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(turns):
            turn, extra = turns[at].lower(), 3 * turns[at].isupper()
            steps.append((4, "D", at + 1, ""))
            if turn != "x":
                steps += [(extra, "K", at + 1, turn), *[(extra + 3, "R", at + 1, r) for r in "ua"]]
        for price, letter, to, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, edits + letter, to, roles + role))


def test_edits_are_the_cheapest_and_the_least():
    rng = random.Random(4)
    for _ in range(1500):
        turns = "".join(rng.choice("suauauauaSUAox") for _ in range(rng.randrange(16)))
        assert cheapest_edits(turns) == search(turns)[:2]


def expected(turns):
    """What the operator returns for one conversation, worked out turn by turn."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    seen, codes, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        if fault:
            faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else "x"
        seen.add((role, text))
        codes += letter
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits, roles = search(codes)
    rows, lines, at = iter(turns), [], 0
    for edit in edits:
        role, text = next(rows)[1:] if edit != "I" else (None, "")
        if edit != "D":
            lines.append((role if edit == "K" else NAMES[roles[at]], text))
            at += 1
    return (gaps, *faults.values(), illegal, cost, edits), lines


def conversations():
    """Made up for the test: turns in disorder, with faults of every kind."""
    rng = random.Random(5)
    texts = ["Yes.", "No!", "What?", "and then", "", " \n", "Done. ", None, "Well."]
    for conv in [*range(60), None]:
        n = rng.randrange(1, 12) if conv != 7 else 300
        numbers = rng.sample(range(2 * n), n)
        yield conv, [(None if i == 3 and n > 5 else numbers[i], rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                      rng.choice(texts) if conv != 7 else f"Turn {rng.randrange(200)}.") for i in range(n)]
    yield 100, [(1, "user", "Same.")] * 40


def test_plans_and_repaired_turns(spark):
    told = dict(conversations())
    rows = [(conv, *turn, 1) for conv, turns in told.items() for turn in turns]
    random.Random(6).shuffle(rows)
    turns = spark.createDataFrame(rows, FIELDS).repartition(4)
    ids = spark.createDataFrame([(1,), (500,), (500,)], "conv_id long")
    plans = plan_repairs(turns, ids)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert plans.count() == len(found) == len(told) + 1
    assert found.pop(500) == (0, 0, 0, 0, 0, 0, "")
    assert found == {conv: expected(rows)[0] for conv, rows in told.items()}

    repaired = apply_repairs(turns, plans)
    lines: dict = {}
    for row in sorted(repaired.collect(), key=lambda r: r.position):
        lines.setdefault(row.conv_id, []).append((row.role, row.text))
    assert lines == {conv: out for conv, rows in told.items() if (out := expected(rows)[1])}
    hashes = {r.conv_id: r.sha256 for r in transcript_hashes(repaired).collect()}
    assert hashes == {conv: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
                      for conv, out in lines.items()}


def test_no_turns(spark):
    none = spark.createDataFrame([], FIELDS)
    assert plan_repairs(none).collect() == []
    assert apply_repairs(none, plan_repairs(none)).collect() == []
