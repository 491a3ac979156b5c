"""A small gated recurrent language model in NumPy with a class-factored softmax.

The chance of a word is the chance of its class given the state, times the
chance of the word within its class given the state.  The model has a fixed
number of words, ``WORDS``; what they stand for is up to the caller.

Texts lie end to end in one array and are read in lanes.  The state is carried
on from window to window and starts anew with each text.  Products are kept
small, so that each runs on the one core of its task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

STATES = 16
CLASSES = 64
IN_CLASS = 64
WORDS = CLASSES * IN_CLASS
#: Words over which errors are passed back.
WINDOW = 16
#: Parts of the texts read side by side.
LANES = 256
#: Words of one class whose chances are worked out in one product.
BLOCK = 32
#: Blocks whose classes are worked out in one product.
JOINED = 4

Weights = dict[str, np.ndarray]


class Texts(NamedTuple):
    ids: np.ndarray     # numbers of the words of all texts in order; each text ends with the same word
    bounds: np.ndarray  # words of text i: ids[bounds[i]:bounds[i + 1]]


class Window(NamedTuple):
    """Words by step and lane."""
    at: np.ndarray      # place in the texts
    ids: np.ndarray
    before: np.ndarray  # the word ahead of each
    fresh: np.ndarray   # whether a text starts here
    live: np.ndarray    # False: past the end of the lane


def start_weights(mass: np.ndarray) -> Weights:
    """A model that gives each of ``WORDS`` words its share of ``mass`` in every state."""
    rng = np.random.default_rng(11)
    mass = mass.reshape(IN_CLASS, CLASSES).T + 1.0  # word i: class i % CLASSES
    of_class = mass.sum(axis=1)
    made = {"vector": rng.normal(0, 0.5, (WORDS, STATES)), "input": rng.normal(0, 0.3, (STATES, 3 * STATES)),
            "input_bias": np.zeros(3 * STATES), "state": rng.normal(0, 0.3, (STATES, 3 * STATES)),
            "class": np.zeros((STATES, CLASSES)), "class_bias": np.log(of_class / of_class.sum()),
            "word": np.zeros((CLASSES, IN_CLASS, STATES)), "word_bias": np.log(mass / of_class[:, None])}
    return {k: v.astype(np.float32, order="C") for k, v in made.items()}


def _word_chances(w: Weights, h: np.ndarray, target: np.ndarray, grad: Weights | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-chance of each word given its state, and the gradient of the loss by the state.

    Words are laid out in blocks of one class each.  States end with a one, which
    takes up the bias.  Logits stay small: biases begin as log-chances and states
    lie within 1.
    """
    group, place = (target % CLASSES).astype(np.uint8), target // CLASSES
    order = np.argsort(group, kind="stable")
    counts = np.bincount(group, minlength=CLASSES)
    blocks = -(-counts // BLOCK)
    blocks[-1] += -blocks.sum() % JOINED
    own = np.repeat(np.arange(CLASSES), blocks)
    at = np.arange(len(order)) + np.repeat((np.cumsum(blocks) - blocks) * BLOCK - np.cumsum(counts) + counts, counts)
    states = np.ones((len(h) + 1, STATES + 1), dtype=h.dtype)  # the last one fills up the blocks
    states[:-1, :STATES] = h
    source = np.full(len(own) * BLOCK, len(h))
    source[at] = order
    x = states.take(source, axis=0).reshape(-1, BLOCK, STATES + 1)
    wide = x.reshape(-1, JOINED * BLOCK, STATES + 1)
    classes = np.vstack([w["class"], w["class_bias"]])
    words = np.concatenate([w["word"].transpose(0, 2, 1), w["word_bias"][:, None]], axis=1)[own]
    p, q = wide @ classes, x @ words
    np.exp(p, out=p)
    np.exp(q, out=q)
    of_p, of_q = 1 / np.einsum("ijk->ij", p), 1 / np.einsum("ijk->ij", q)
    group, place = at * CLASSES + group[order], at * IN_CLASS + place[order]
    logp = np.empty(len(order), dtype=h.dtype)
    logp[order] = np.log(p.take(group) * of_p.take(at) * q.take(place) * of_q.take(at) + 1e-30)
    if grad is None:
        return logp, None
    empty = source == len(h)
    of_p.ravel()[empty], of_q.ravel()[empty] = 0, 0
    p *= of_p[..., None]
    q *= of_q[..., None]
    p.ravel()[group] -= 1
    q.ravel()[place] -= 1
    d_class = (wide.transpose(0, 2, 1) @ p).sum(axis=0)
    grad["class"], grad["class_bias"] = d_class[:STATES], d_class[STATES]
    by_block, last = x.transpose(0, 2, 1) @ q, np.cumsum(blocks)
    d_words = np.array([by_block[a:b].sum(axis=0) for a, b in zip(last - blocks, last)])
    grad["word"], grad["word_bias"] = np.ascontiguousarray(d_words[:, :STATES].transpose(0, 2, 1)), d_words[:, STATES]
    d_x = (p @ w["class"].T).reshape(-1, BLOCK, STATES)
    d_x += q @ words[:, :STATES].transpose(0, 2, 1)
    laid = np.empty_like(order)
    laid[order] = at
    return logp, d_x.reshape(-1, STATES).take(laid, axis=0)


def run_window(w: Weights, h: np.ndarray, part: Window, learn: bool) -> tuple[np.ndarray, np.ndarray, Weights | None]:
    """New states, log-chances of the live words in order, and gradients if asked for.

    Within a window lanes come last, so that each gate lies in one piece of memory.
    """
    s = STATES
    # A gate is 0.5 + 0.5 * tanh(x / 2); the weights take up the division.
    scale = np.repeat(np.array([0.5, 0.5, 1], dtype=h.dtype), s)
    known = np.ones((*part.ids.shape, s + 1), dtype=h.dtype)
    known[..., :s] = w["vector"].take(part.before, axis=0)
    read = (np.vstack([w["input"], w["input_bias"]]) * scale).T @ known.transpose(0, 2, 1)
    pull, carried = (w["state"] * scale).T, (~part.fresh).astype(h.dtype)
    r, z, c = read[:, :s], read[:, s:2 * s], read[:, 2 * s:]
    pulled, states = np.empty_like(read), np.empty_like(c)
    entered = np.empty_like(c)
    h = h.T
    for t, gates in enumerate(read[:, :2 * s]):
        np.multiply(h, carried[t], out=entered[t])
        np.matmul(pull, entered[t], out=pulled[t])
        gates += pulled[t, :2 * s]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        c[t] += r[t] * pulled[t, 2 * s:]
        np.tanh(c[t], out=c[t])
        h = np.subtract(entered[t], c[t], out=states[t])
        h *= z[t]
        h += c[t]
    grad = {} if learn else None
    scores, d_out = _word_chances(w, states.transpose(0, 2, 1)[part.live], part.ids[part.live], grad)
    if learn:
        d_all = np.zeros((*part.ids.shape, s), dtype=h.dtype)
        d_all[part.live] = d_out
        d_all = np.ascontiguousarray(d_all.transpose(0, 2, 1))
        dh, passed, back = np.zeros_like(h), np.empty_like(read), np.empty_like(read)
        for t in reversed(range(len(read))):
            dh += d_all[t]
            da, dg = passed[t], back[t]
            closed = dh * (1 - z[t])
            dc = np.multiply(closed, 1 - c[t] * c[t], out=da[2 * s:])
            np.multiply(dc * pulled[t, 2 * s:], r[t] * (1 - r[t]), out=da[:s])
            np.multiply(closed, (entered[t] - c[t]) * z[t], out=da[s:2 * s])
            dg[:2 * s] = da[:2 * s]
            np.multiply(dc, r[t], out=dg[2 * s:])
            dh *= z[t]
            dh += w["state"] @ dg
            dh *= carried[t]
        grad["state"] = (entered @ back.transpose(0, 2, 1)).sum(axis=0)
        d_input = (passed @ known).sum(axis=0).T
        grad["input"], grad["input_bias"] = d_input[:s], d_input[s]
        before, d_vector = part.before.ravel(), (w["input"] @ passed).transpose(1, 0, 2).reshape(s, -1)
        grad["vector"] = np.array([np.bincount(before, d, WORDS) for d in d_vector], dtype=h.dtype).T
    return h.T, scores, grad


def _windows(texts: Texts, starts: np.ndarray, words: int) -> Iterator[tuple[np.ndarray, Window]]:
    """Windows over the lanes that begin at ``starts``, and the numbers of the lanes still going on.

    Each has ``WINDOW`` steps, or more where that takes no more than ``words`` words.
    """
    ids, total = texts.ids, len(texts.ids)
    first = np.zeros(total, dtype=bool)
    first[texts.bounds[:-1]] = True
    length = np.diff(starts, append=total)
    t = 0
    while len(own := np.flatnonzero(length > t)):
        steps = min(max(WINDOW, words // len(own)), int(length.max()) - t)
        step = t + np.arange(steps)[:, None]
        live = step < length[own]
        at = np.where(live, starts[own] + step, 0)
        yield own, Window(at, ids[at], ids[at - 1], first[at], live)
        t += steps


def score(w: Weights, texts: Texts) -> np.ndarray:
    """Natural log-probability of each word, given all words before it in its text."""
    out = np.zeros(len(texts.ids), dtype=np.float32)
    if not len(out):
        return out
    even = np.arange(0, len(out), -(-len(out) // LANES))
    starts = np.unique(texts.bounds[np.searchsorted(texts.bounds[:-1], even, side="right") - 1])
    h = np.zeros((len(starts), STATES), dtype=np.float32)
    for own, part in _windows(texts, starts, LANES * WINDOW):
        h[own], scores, _ = run_window(w, h[own], part, False)
        out[part.at[part.live]] = scores
    return out


def _adam_step(weights: np.ndarray, means: np.ndarray, squares: np.ndarray, gradient: np.ndarray, pace: float) -> None:
    """Change ``weights`` in place, in parts that stay in the cache of one core."""
    rows = max(1, 8192 * len(weights) // weights.size)
    for a in range(0, len(weights), rows):
        w, m, v, g = (x[a:a + rows] for x in (weights, means, squares, gradient))
        m *= 0.9
        m += 0.1 * g
        g *= g
        g *= 0.001
        v *= 0.999
        v += g
        np.sqrt(v, out=g)
        g += 1e-6
        np.divide(m, g, out=g)
        g *= pace
        w -= g


def train(w: Weights, batches: Iterable[Texts], rate: float = 0.03) -> int:
    """One pass over all texts with truncated backpropagation (Adam steps); changes ``w`` and returns the number of words.

    Lanes have equal lengths, so a long text may be learnt from in several parts.
    """
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = read = 0
    for texts in batches:
        if not len(texts.ids):
            continue
        starts = np.arange(0, len(texts.ids), max(WINDOW, -(-len(texts.ids) // LANES)))
        h = np.zeros((len(starts), STATES), dtype=np.float32)
        for own, part in _windows(texts, starts, 0):
            h[own], scores, grad = run_window(w, h[own], part, True)
            step += 1
            read += len(scores)
            pace = rate * min(1.0, len(scores) / 1000) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for k, g in grad.items():
                _adam_step(w[k], mean[k], square[k], g / len(scores), pace)
            if step % 256 == 0:
                for m in mean.values():
                    m[np.abs(m) < 1e-30] = 0  # arithmetic on still smaller numbers is slow
    return read
