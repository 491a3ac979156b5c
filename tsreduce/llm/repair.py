"""The cheapest edits that bring a list of turns into an order fit for training.

A conversation is in order when it has an optional system turn first and then
user and assistant in turn, ending with the assistant; none at all will do
too.  Edits are spelled with one letter each, in the order of the turns:

- D deletes a turn (4), which repeats and blank turns require;
- I inserts an empty turn (3);
- K keeps a turn (0) where its role fits;
- R keeps its text under the role that fits (3).

A turn that breaks off costs 3 more unless it is deleted.  Every turn is a
layer of a lattice whose nodes are the roles that the conversation may have
ended with so far, and edits are arcs between them.  The auction algorithm for
shortest paths holds a price for every node, never above the cost of its way
to the end.  It extends a path from the start along arcs that the prices show
to be tight, and where there is none it raises the last node's price and takes
a step back.  Prices only rise, so of the tight arcs of a node that stays on
the path the first in ASCII order remains the right choice: the finished path
spells the least of all cheapest edits.

Long conversations are solved in windows of a few turns, from the last to the
first, each with the converged prices of the one behind it.  Windows recur
all over a corpus, so their solutions are kept.
"""

from __future__ import annotations

from functools import lru_cache

WINDOW = 6
ROLES = "sua"  # by initial: system, user, assistant; any other letter stands for no known role
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or renamed turn gets after each of the above.
FOLLOWING = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, RENAME, BROKEN = 4, 3, 3, 3
#: Cost of the turns to insert at the end, by the role that comes last.
ENDINGS = (0, 2 * INSERT, INSERT, 0)

# A turn is one letter: its initial or "o", in capitals if it breaks off, or "x" if it has to go.
MUST_GO = "x"


def arcs(turn: str, layer: int, state: int) -> list[tuple[int, str, int]]:
    """(cost, letter, next node) of the edits at one node, letters in ASCII order."""
    after = FOLLOWING[state]
    out = [(DELETE, "D", 4 * (layer + 1) + state), (INSERT, "I", 4 * layer + after)]
    if turn != MUST_GO:
        extra = BROKEN if turn.isupper() else 0
        role = ROLES.find(turn.lower()) + 1
        if role == after or (role == SYSTEM and state == START):
            out.append((extra, "K", 4 * (layer + 1) + role))
        out.append((extra + RENAME, "R", 4 * (layer + 1) + after))
    return out


@lru_cache(maxsize=100_000)
def solve_window(turns: str, ends: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """Cost, edits and last role of the cheapest way through a window, from each role before it.

    ``ends`` are the costs of going on from each role behind the window.
    """
    last = 4 * len(turns)
    out = [arcs(turn, layer, state) for layer, turn in enumerate(turns) for state in range(4)]
    price = [0] * last + list(ends)
    found = []
    for start in range(4):
        path, edits = [start], []
        while path[-1] < last:
            node = path[-1]
            best, letter, follower = min(((cost + price[to], letter, to) for cost, letter, to in out[node]))
            if price[node] == best:
                path.append(follower)
                edits.append(letter)
            else:
                price[node] = best
                if edits:
                    path.pop()
                    edits.pop()
        found.append((price[start], "".join(edits), path[-1] - last))
    return tuple(found)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation; on a tie the ASCII-least."""
    ends, shift, windows = ENDINGS, 0, []
    for at in reversed(range(0, len(turns), WINDOW)):
        windows.append(solve_window(turns[at:at + WINDOW], ends))
        costs = [cost for cost, _, _ in windows[-1]]
        shift += min(costs)
        ends = tuple(cost - min(costs) for cost in costs)
    total, state, edits = shift + ends[START], START, []
    for window in reversed(windows):
        _, letters, state = window[state]
        edits.append(letters)
    return total, "".join(edits) + "I" * (ENDINGS[state] // INSERT)
