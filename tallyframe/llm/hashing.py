"""Word and shingle hashes of many texts at once, with numpy.

Words are maximal runs of bytes other than ASCII white space; A-Z count as
a-z. Work is done in slices of bounded size, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20_240_607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of one buffer."""
    raw = np.frombuffer(buffer, np.uint8)
    inside = np.flatnonzero(~_SPACE[raw])
    if not len(inside):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(first, append=len(inside))
    powers = np.cumprod(np.full(lengths.max(), _MULTIPLIER))
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE[raw[inside]] * powers[place], first)), inside[first]


def pieces(text: bytes) -> Iterator[bytes]:
    """A long text in slices that end at white space, so that no word is cut."""
    at = 0
    while len(text) - at > SLICE_BYTES:
        cut = max(text.rfind(c, at + 1, at + SLICE_BYTES) for c in (b" ", b"\n", b"\t", b"\r"))
        if cut < 0:
            after = [i for c in (b" ", b"\n", b"\t", b"\r") if (i := text.find(c, at + SLICE_BYTES)) > 0]
            cut = min(after, default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text i has words ``bounds[i]:bounds[i + 1]``."""
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts), np.int64)
    group: list[bytes] = []
    size = begin = 0

    def close(end: int) -> None:
        if group:
            found, at = hash_words(b"\n".join(group))
            ends = np.cumsum([len(t) + 1 for t in group])
            counts[begin:end] = np.diff(np.searchsorted(at, ends), prepend=0)
            hashes.append(found)

    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace")
        if size + len(raw) > SLICE_BYTES:
            close(i)
            group, size, begin = [], 0, i
        if len(raw) > SLICE_BYTES:
            parts = [hash_words(p)[0] for p in pieces(raw)]
            counts[i] = sum(map(len, parts))
            hashes += parts
            begin = i + 1
            continue
        group.append(raw)
        size += len(raw)
    close(len(texts))
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), np.concatenate([[0], np.cumsum(counts)])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, np.uint64(size))
    for i in range(size):
        total = mix(total * _MULTIPLIER + words[i:i + n])
    return total


def slices(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes sum to ``limit`` at most, or hold one item."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > limit:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)
