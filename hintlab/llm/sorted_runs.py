"""Sorted runs of byte strings: front coding and a merge that knows common prefixes."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each sorted string, what it shares with the one before, and the rest of it."""
    shared = [common_prefix(a, b) for a, b in zip([b"", *strings], strings)]
    return shared, [text[k:] for k, text in zip(shared, strings)]


def front_decode(shared: list[int], rests: list[bytes]) -> Iterator[bytes]:
    text = b""
    for k, rest in zip(shared, rests):
        text = text[:k] + rest
        yield text


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merges front-coded runs in a loser tree.

    Yields ``(run, shared, text)`` in order; ``shared`` is the common prefix with the
    text before. Every waiting string remembers its common prefix with the last
    string that came out. Of two strings the one that shares more comes first, and
    on a tie they are compared only beyond what both share with it.
    """
    coded = [zip(shared, front_decode(shared, rests)) for shared, rests in runs]
    leaves = 1 << max(len(runs) - 1, 1).bit_length()
    texts = [b""] * leaves
    known = [-1] * leaves  # -1: the run has ended
    losers = [0] * leaves

    def advance(run: int) -> None:
        known[run], texts[run] = next(coded[run], (-1, b"")) if run < len(coded) else (-1, b"")

    def play(x: int, y: int) -> tuple[int, int]:
        if known[x] != known[y]:
            return (x, y) if known[x] > known[y] else (y, x)
        if known[x] >= 0:
            k = common_prefix(texts[x], texts[y], known[x])
            if texts[x][k : k + 1] > texts[y][k : k + 1]:
                x, y = y, x
            known[y] = k
        return x, y

    def first(node: int) -> int:
        if node >= leaves:
            advance(node - leaves)
            return node - leaves
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1)
    while known[winner] >= 0:
        yield winner, known[winner], texts[winner]
        advance(winner)
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
