"""Word and shingle hashes of whole texts, computed with numpy inside tasks.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

import numpy as np

#: bytes hashed at a time, so that memory does not grow with a text's length
BLOCK = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 4096)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers: every output bit depends on every input bit."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _blocks(data: bytes):
    """Cut at white space, so that no word is split."""
    start = 0
    while len(data) - start > BLOCK:
        cut = max(data.rfind(b" ", start, start + BLOCK), data.rfind(b"\n", start, start + BLOCK))
        if cut <= start:  # one word longer than a block, or other white space only
            cut = next((i for i in range(start + BLOCK, len(data)) if _SPACE[data[i]]), len(data))
        yield data[start:cut]
        start = cut
    yield data[start:]


def _hash_group(group: list[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some texts, and how many each has."""
    global _POWERS
    raw = np.frombuffer(b"\n".join(group), np.uint8)
    solid = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=solid[1:-1])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(group), np.int64)
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(_BASE, 2 * int(lengths.max()))
    values = (_LOWER[raw] if lower else raw)[solid[1:-1]].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    values *= _POWERS[np.arange(len(values)) - np.repeat(first, lengths)]
    text_ends = np.cumsum([len(text) + 1 for text in group])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return mix(np.add.reduceat(values, first)), counts


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of some UTF-8 texts, and bounds: text i has words ``bounds[i]:bounds[i + 1]``.

    Equal words have equal hashes. ``lower`` reads A-Z as a-z. Texts are
    hashed together up to ``BLOCK`` bytes, and longer ones in parts.
    """
    hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(texts) + 1, np.int64)
    group, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for part in _blocks(text):
            group.append(part)
            owners.append(i + 1)
            size += len(part)
            if size >= BLOCK:
                found = _hash_group(group, lower)
                hashes.append(found[0])
                np.add.at(counts, owners, found[1])
                group, owners, size = [], [], 0
    if group:
        found = _hash_group(group, lower)
        hashes.append(found[0])
        np.add.at(counts, owners, found[1])
    return np.concatenate(hashes), np.cumsum(counts)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, in order."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    factors = _powers(0xD6E8FEB86659FD93 | 1, size)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += words[i:i + count] * factors[i]
    return mix(total)


def shingle_sets(texts: list[bytes], size: int = 5, lower: bool = False) -> list[np.ndarray]:
    """Per text its distinct ``size``-word shingles, sorted; a shorter text is one shingle, an empty one has none."""
    words, bounds = word_hashes(texts, lower)
    runs = windows(words, size)
    out = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = runs[start:end - size + 1] if end - start >= size else windows(words[start:end], max(1, end - start))
        own = np.sort(own)
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


def groups_of_texts(texts: list, limit: int = BLOCK):
    """Slices of a list of texts that hold about ``limit`` bytes each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
