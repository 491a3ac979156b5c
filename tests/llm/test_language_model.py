import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tsreduce.llm import gated_network as network
from tsreduce.llm.language_model import Vocabulary, score_texts
from tsreduce.llm.words import word_codes


def _model(seed):
    """Weights away from their start, and short texts over few of the words."""
    rng = np.random.default_rng(seed)
    w = {k: (v + rng.normal(0, 0.2, v.shape)).astype(np.float64)
         for k, v in network.start_weights(np.arange(float(network.WORDS), 0, -1)).items()}
    ids = rng.choice([0, 1, 64, 65, 4000], 60)
    ids[[9, 10, 39, 59]] = 7  # the end of a text
    return w, network.Texts(ids, np.array([0, 10, 11, 40, 60]))


def _slow_log_chances(w, texts):
    """Each word by itself, straight from the formulas of the gated unit and the two softmaxes."""
    out, s = [], network.STATES
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    for a, b in zip(texts.bounds[:-1], texts.bounds[1:]):
        h, before = np.zeros(s), 7
        for word in texts.ids[a:b]:
            x, g = w["vector"][before] @ w["input"] + w["input_bias"], h @ w["state"]
            r, z = sigmoid(x[:s] + g[:s]), sigmoid(x[s:2 * s] + g[s:2 * s])
            h = z * h + (1 - z) * np.tanh(x[2 * s:] + r * g[2 * s:])
            k, i = word % network.CLASSES, word // network.CLASSES
            out.append(np.log(softmax(h @ w["class"] + w["class_bias"])[k])
                       + np.log(softmax(w["word"][k] @ h + w["word_bias"][k])[i]))
            before = word
    return np.array(out)


def test_log_chances_match_formulas():
    w, texts = _model(1)
    assert network.score(w, texts) == pytest.approx(_slow_log_chances(w, texts), rel=1e-4)


def test_gradients_match_differences():
    w, texts = _model(2)
    own, part = next(network._windows(texts, np.array([0, 11, 40]), 90))
    h = np.zeros((3, network.STATES))
    grad = network.run_window(w, h, part, True)[2]
    for k, v in w.items():
        at = np.unravel_index(np.abs(grad[k]).argmax(), v.shape)
        keep = v[at]
        v[at] = keep + 1e-4
        up = -_slow_log_chances(w, texts).sum()
        v[at] = keep - 1e-4
        assert grad[k][at] == pytest.approx((up + _slow_log_chances(w, texts).sum()) / 2e-4, rel=1e-3)
        v[at] = keep


def test_scores(spark):
    rng = random.Random(2)
    tongues = [[f"{p}{i}" for i in range(40)] for p in ("Ba", "ko", "ri")]  # made-up languages
    rows = [(i, " ".join(rng.choice(tongues[i % 3]) for _ in range(rng.randrange(5, 90)))) for i in range(6000)]
    rows += [(9000, ""), (9001, None), (None, "no id"), (5, rows[5][1]), (9002, "never seen " * 3000), (9003, "ba1 " * 9000)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").repartition(3)
    found = score_texts(docs).collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    c = Counter(w for i, t in rows if not held(i) for w in split(t))
    n, v = sum(c.values()), len(c)
    expected = sorted((str(i), held(i), len(s := split(t)), sum(c[w] > 0 for w in s), n,
                       round(sum(math.log10((c[w] + 1) / (n + v + 1)) for w in s), 3)) for i, t in rows)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3))
                  for r in found) == expected
    unseen = [r for r in found if r.held_out and r.doc_id < 6000]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in found)


def test_rarer_words_are_told_apart(spark):
    rng = random.Random(6)
    common = [f"all{i}" for i in range(520)]  # made-up words that say nothing about the others
    tongues = [[f"{p}{i}" for i in range(600)] for p in ("ba", "ko")]  # made-up languages of rarer words
    rows = [(i, " ".join(rng.choice(common if rng.random() < 0.5 else tongues[i % 2]) for _ in range(80)))
            for i in range(9000)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found)
    assert gain > 0.05  # of at most 0.15: half of the words could be guessed twice as well


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_words_have_their_own_codes():
    turn = str.maketrans("ab", "ba")
    word = "a"
    while len(word) < 1024:  # a pattern that many hashes of whole words can't tell from its opposite
        word += word.translate(turn)
    codes, bounds = word_codes(pa.array([f" {word}  {word.translate(turn)}", "", f"x{word} x {word.upper()}"]))
    assert len(set(codes.tolist())) == 4 and codes[0] == codes[4] and bounds.tolist() == [0, 2, 2, 5]


def test_training_changes_every_kind_of_weight_and_raises_the_chance_of_the_texts():
    texts = network.Texts(np.tile(np.arange(50), 200), np.arange(0, 10_001, 50))
    start = network.start_weights(np.arange(float(network.WORDS), 0, -1))
    w = {k: v.copy(order="F") for k, v in start.items()}
    assert network.train(w, [texts] * 3) == 30_000
    assert all((w[k] != start[k]).any() for k in w)
    assert network.score(w, texts).mean() > network.score(start, texts).mean() + 1


def test_lookup_equals_a_dictionary():
    words = np.array([0, 1, 5 << 40, (5 << 40) + 1, 2**63, 2**64 - 1], dtype=np.uint64)
    counts = np.array([9, 8, 7, 6, 5, 4])
    known = dict(zip(words.tolist(), counts.tolist()))
    codes = np.array([*known, 2, 2**63 + 1, 2**64 - 2, 5 << 39], dtype=np.uint64)
    place, count = Vocabulary(words, counts).find(codes)
    assert count.tolist() == [known.get(c, 0) for c in codes.tolist()]
    assert place[:6].tolist() == list(range(6)) and (place[6:] >= network.WORDS - 1024).all()
