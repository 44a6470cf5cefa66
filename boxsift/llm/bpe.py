"""Byte-pair merging of one piece of text, with a heap over a linked list."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge(symbols: list, rank: Callable[[tuple], int | None]) -> list:
    """Join adjacent symbols, the lowest rank first and the leftmost among equals.

    ``rank((a, b))`` is None where a pair does not merge; it must tell pairs
    apart or rank those alike whose join is equal. Symbols support ``+``. Each
    merge touches two neighbours, so a piece of n symbols takes O(n log n).
    """
    count = len(symbols)
    if count == 2:
        return symbols if rank((symbols[0], symbols[1])) is None else [symbols[0] + symbols[1]]
    symbols = [*symbols, None]
    after, before = list(range(1, count + 2)), list(range(-1, count))
    ranks = [*map(rank, zip(symbols[:count - 1], symbols[1:count])), None, None]  # of each symbol with the next
    heap = [r * count + i for i, r in enumerate(ranks) if r is not None]
    heapify(heap)
    while heap:
        r, i = divmod(heappop(heap), count)
        if ranks[i] != r:  # one of the two has been merged since
            continue
        j = after[i]
        joined = symbols[i] = symbols[i] + symbols[j]
        symbols[j] = ranks[j] = None
        after[i] = k = after[j]
        before[k] = i
        ranks[i] = r = rank((joined, symbols[k])) if k < count else None
        if r is not None:
            heappush(heap, r * count + i)
        h = before[i]
        if h >= 0:
            ranks[h] = r = rank((symbols[h], joined))
            if r is not None:
                heappush(heap, r * count + h)
    return [s for s in symbols if s is not None]
